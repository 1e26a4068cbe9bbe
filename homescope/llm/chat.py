"""Chat transcripts as plain text turned into canonical turns.

A hidden Markov model reads a transcript line by line. Its states say who speaks and whether the
line begins a turn or goes on with one; it sees the speaker marker at the start of a line, the
line's length and its ending. Probabilities are counts over labelled transcripts, and the
Viterbi path gives each line its speaker, also where markers are missing or unusual.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = tuple((role, begins) for role in ROLES for begins in (True, False))
MARKERS = 2_048
LENGTHS = 12
ENDINGS = ("", "?", ".", ":", ",", "!")
FEATURES = (MARKERS, LENGTHS, len(ENDINGS) + 1)

_MARKER = re.compile(r"\s*[\[(<*#>|]*\s*([^\W\d_][^\W_]{0,19})\s*(?:[\])>*|]+\s*:?|[\])*]*\s*:)[\])>*|]*(?:\s+|$)")
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _observe(line: str) -> tuple[int, int, int]:
    """Marker, length and ending of a line as small numbers; marker 0 means none."""
    marker = _MARKER.match(line)
    text = line.strip()
    ending = ENDINGS.index(text[-1:]) if text[-1:] in ENDINGS else len(ENDINGS)
    return (1 + zlib.crc32(marker[1].lower().encode()) % (MARKERS - 1) if marker else 0, min(len(text).bit_length(), LENGTHS - 1), ending)


class TurnModel:
    """Log probabilities of the first state, of following states and of what a line shows."""

    def __init__(self, counts: dict[tuple[str, int, int], int]):
        n = len(STATES)
        start, follow = np.full(n, 0.1), np.full((n, n), 0.1)
        seen = [np.full((n, size), 0.1 if k else 0.001) for k, size in enumerate(FEATURES)]
        for (kind, a, b), count in counts.items():
            if kind == "start":
                start[b] += count
            elif kind == "follow":
                follow[a, b] += count
            else:
                seen[int(kind)][a, b] += count
        self.start = np.log(start / start.sum())
        self.follow = np.log(follow / follow.sum(axis=1, keepdims=True))
        self.seen = [np.log(s / s.sum(axis=1, keepdims=True)) for s in seen]

    def path(self, lines: list[str]) -> list[int]:
        """The most likely states; of equal paths the one whose states come first."""
        shown = np.array([_observe(line) for line in lines])
        score = sum(s[:, shown[:, k]].T for k, s in enumerate(self.seen))
        best, back = self.start + score[0], []
        for row in score[1:]:
            ways = best[:, None] + self.follow
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def learn_turns(labelled: DataFrame) -> TurnModel:
    """A model from transcripts: ``text`` and ``line_roles``, for each line its role, with a ``+``
    behind it where a turn begins. Transcripts with a null, an unknown role or another number of
    labels than lines are left out. The counts that reach the driver are at most one for each
    state and feature value."""
    states = {role + "+" * begins: i for i, (role, begins) in enumerate(STATES)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int, int], int] = {}
        for batch in batches:
            for text, roles in zip(batch["text"].to_pylist(), batch["line_roles"].to_pylist()):
                lines = (text or "").split("\n")
                path = [states.get(r, -1) for r in roles or ()]
                if len(path) != len(lines) or -1 in path:
                    continue
                events = [("start", 0, path[0])] + [("follow", a, b) for a, b in zip(path, path[1:])]
                events += [(str(k), s, v) for s, line in zip(path, lines) for k, v in enumerate(_observe(line))]
                for event in events:
                    counts[event] = counts.get(event, 0) + 1
        kinds = [pa.string(), pa.int32(), pa.int32()]
        columns = [pa.array([k[i] for k in counts], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], ["kind", "a", "b", "n"])

    rows = labelled.select("text", "line_roles").mapInArrow(count, "kind string, a int, b int, n long").groupBy("kind", "a", "b").agg(F.sum("n").alias("n")).collect()
    return TurnModel({(r["kind"], r["a"], r["b"]): r["n"] for r in rows})


def parse_turns(text: Column, model: TurnModel) -> Column:
    """The turns of a transcript: ``array<struct<role, text>>``, markers taken off and outer blank
    lines dropped. Turns without text are left out; a null or blank transcript has none."""

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def turns(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            found: list[dict] = []
            lines = (text or "").split("\n")
            for line, state in zip(lines, model.path(lines) if text and not text.isspace() else ()):
                role, begins = STATES[state]
                if begins or not found or found[-1]["role"] != role:
                    found.append({"role": role, "text": line[marker.end() :] if begins and (marker := _MARKER.match(line)) else line})
                else:
                    found[-1]["text"] += "\n" + line
            out.append([{"role": t["role"], "text": t["text"].strip()} for t in found if t["text"].strip()])
        return pa.array(out, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return turns(text)


def render_turns(turns: Column) -> Column:
    """Turns as one text, each between TURN_START with its role and TURN_END. Where a turn's text
    holds such a mark, a blank splits it, so that no text can pass for a turn."""
    safe = lambda t: F.regexp_replace(t, r"<\|(im_start|im_end)\|>", "< |$1|>")
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(TURN_START), t["role"], F.lit("\n"), safe(t["text"]), F.lit(TURN_END))), "\n")


def format_chats(transcripts: DataFrame, model: TurnModel, text_col: str = "text") -> DataFrame:
    """``transcripts`` with ``turns`` and ``chat``, in place of any columns of these names."""
    parsed = transcripts.drop("turns", "chat").withColumn("turns", parse_turns(F.col(text_col), model))
    return parsed.withColumn("chat", render_turns(F.col("turns")))
