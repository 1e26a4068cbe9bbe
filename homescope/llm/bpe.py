"""Byte-pair encoding and decoding with a public tokenizer file, by speculation and check.

A word's tokens are first guessed by greedy longest match. A guess is the true encoding
exactly when every token is reachable and every two neighbours are compatible: undoing their
merges from the latest back, no merge across their border would have come first. One
vectorized pass checks all neighbours of all new words of a slice; only words that fail are
merged pair by pair.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from homescope.llm.phases import few_at_once
from homescope.llm.words import slices

WORD_FILE = "word_bpe_49k.json"
CACHED_WORDS = 200_000
LONG_WORD = 256
MERGED_AT_ONCE = 1 << 20
NONE = np.iinfo(np.int64).max

_loaded: dict[str, "Vocabulary"] = {}


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens and merges of a word-end BPE file, with the words encoded so far."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or spec["decoder"] or spec["post_processor"]:
            raise ValueError("expected a BPE file with word ends and neither decoder nor post-processor")
        suffix, letters = model["end_of_word_suffix"], _byte_letters()
        size = max([*model["vocab"].values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.strings = [""] * size
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for token, i in model["vocab"].items():
            self.strings[i] = token
            known, body = (self.final, token.removesuffix(suffix)) if token.endswith(suffix) else (self.inner, token)
            if body and all(c in letters for c in body):
                known[bytes(letters[c] for c in body)] = i
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, i in self.special.items():
            self.strings[i] = content
        self.split_special = regex.compile("(" + "|".join(regex.escape(c) for c in self.special) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        white = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
        self.find = regex.compile(pattern.replace(r"[^\s", "[^" + white)).findall

        vocab = model["vocab"]
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64).reshape(-1, 3)
        self.left, self.right, self.rank = np.full(size, -1), np.full(size, -1), np.full(size, -1)
        self.left[pairs[:, 2]], self.right[pairs[:, 2]], self.rank[pairs[:, 2]] = pairs[:, 0], pairs[:, 1], np.arange(len(pairs))
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.made = pairs[:, 2]
        self.single = np.array([self.inner[bytes([b])] for b in range(256)])
        self.last = np.array([self.final[bytes([b])] for b in range(256)])
        self.longest: dict[bytes, int] = {}
        for token in (*self.inner, *self.final):
            self.longest[token[:2]] = max(len(token), self.longest.get(token[:2], 1))

        merged = np.flatnonzero(self.rank >= 0)
        self.reachable = np.ones(size, bool)
        self.reachable[merged] = self._compatible(self.left[merged], self.right[merged], whole=True)
        for i in merged[np.argsort(self.rank[merged])]:
            self.reachable[i] &= self.reachable[self.left[i]] and self.reachable[self.right[i]]
        self.words: dict[str, bytes] = {}

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NONE)

    def _compatible(self, a: np.ndarray, b: np.ndarray, whole: bool = False) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart when their joined text is encoded. With
        ``whole``, whether they form before the merge that joins them."""
        good, limit, live = np.ones(len(a), bool), np.full(len(a), NONE), np.arange(len(a))
        first = whole
        while len(live):
            if not first:
                clash = self._merge_rank(a, b) < limit
                good[live[clash]] = False
                a, b, live = a[~clash], b[~clash], live[~clash]
            first = False
            ra, rb = self.rank[a], self.rank[b]
            more = np.maximum(ra, rb) >= 0
            a, b, live, ra, rb = a[more], b[more], live[more], ra[more], rb[more]
            # Of equal merges the left one comes first, so the right one is undone first.
            undo_left = ra > rb
            limit = np.where(undo_left, ra, rb + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return good

    def _guess(self, word: bytes) -> list[int]:
        ids, at, n = [], 0, len(word)
        inner, final, longest = self.inner, self.final, self.longest
        while at < n:
            stop = min(n, at + longest.get(word[at : at + 2], 1))
            if stop == n:
                if (i := final.get(word[at:])) is not None:
                    ids.append(i)
                    return ids
                stop = n - 1
            while (i := inner.get(word[at:stop])) is None:
                stop -= 1
            ids.append(i)
            at = stop
        return ids

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Exact merging of one long word: the earliest merge comes from a heap, the leftmost of
        equals first, and joined tokens stay linked to their neighbours."""
        raw = np.frombuffer(word, np.uint8)
        start = self.single[raw]
        start[-1] = self.last[raw[-1]]
        ranks = self._merge_rank(start[:-1], start[1:])
        places = np.flatnonzero(ranks != NONE)
        heap = list(zip(ranks[places].tolist(), places.tolist()))
        heapq.heapify(heap)
        ids, n = start.tolist(), len(start)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        known: dict[tuple[int, int], int] = {}

        def rank(a: int, b: int) -> int:
            if (a, b) not in known:
                known[a, b] = int(self._merge_rank(np.array([a]), np.array([b]))[0])
            return known[a, b]

        while heap:
            order, at = heapq.heappop(heap)
            right = after[at]
            # An entry is outdated once either of its tokens has been joined to another.
            if ids[at] < 0 or right >= n or rank(ids[at], ids[right]) != order:
                continue
            ids[at], ids[right] = int(self.made[order]), -1
            after[at] = after[right]
            if after[at] < n:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < n and (new := rank(ids[left], ids[after[left]])) != NONE:
                    heapq.heappush(heap, (new, left))
        merged = np.array(ids)
        return merged[merged >= 0]

    def _merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Exact merging, side by side for words of like length: each step joins the earliest
        merge of every word, the leftmost of equals."""
        out: list[np.ndarray] = [np.empty(0)] * len(words)
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                out[i] = self._merge_long(word)
        order = sorted((i for i, word in enumerate(words) if len(word) <= LONG_WORD), key=lambda i: len(words[i]))
        while order:
            width = len(words[order[0]]) * 5 // 4 + 1
            count = next((k for k, i in enumerate(order) if len(words[i]) > width or k * width > MERGED_AT_ONCE), len(order))
            group, order = np.array(order[:count]), order[count:]
            ids = np.full((count, len(words[group[-1]]) + 1), -1)
            for row, i in enumerate(group):
                ids[row, : len(words[i])] = self.single[np.frombuffer(words[i], np.uint8)]
                ids[row, len(words[i]) - 1] = self.last[words[i][-1]]
            ranks = np.where(ids[:, 1:] < 0, NONE, self._merge_rank(ids[:, :-1], ids[:, 1:]))
            while len(group):
                at = ranks.argmin(axis=1)
                rows = np.arange(len(group))
                rank = ranks[rows, at]
                done = rank == NONE
                for row in np.flatnonzero(done):
                    out[group[row]] = ids[row, : np.argmax(ids[row] < 0)]
                if done.any():
                    group, ids, ranks, at, rank = group[~done], ids[~done], ranks[~done], at[~done], rank[~done]
                    rows = np.arange(len(group))
                if not len(group):
                    break
                columns = np.arange(ids.shape[1] - 1)
                ids[rows, at] = self.made[rank]
                ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
                ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), axis=1)
                if not ranks.shape[1]:
                    ids, ranks = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1), np.full((len(group), 1), NONE)
                    continue
                for column in (at - 1, at):
                    inside = np.flatnonzero((column >= 0) & (column < ranks.shape[1]))
                    a, b = ids[inside, column[inside]], ids[inside, column[inside] + 1]
                    ranks[inside, column[inside]] = np.where(b < 0, NONE, self._merge_rank(a, b))
        return out

    def learn(self, words: set[str]) -> None:
        """Encode words not met before."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        guesses = [self._guess(w) for w in raw]
        ends = np.cumsum([len(g) for g in guesses])
        ids = np.concatenate([np.asarray(g, np.int64) for g in guesses])
        owner = np.repeat(np.arange(len(raw)), np.diff(ends, prepend=0))
        wrong = np.zeros(len(raw), bool)
        wrong[owner[~self.reachable[ids]]] = True
        pairs = np.flatnonzero(owner[1:] == owner[:-1])
        wrong[owner[pairs[~self._compatible(ids[pairs], ids[pairs + 1])]]] = True
        for i, merged in zip(np.flatnonzero(wrong), self._merge([raw[i] for i in np.flatnonzero(wrong)])):
            guesses[i] = merged
        self.words.update((word, np.asarray(guess, "<u4").tobytes()) for word, guess in zip(words, guesses))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        split: list[list] = []
        new: set[str] = set()
        for text in texts:
            parts = []
            for k, piece in enumerate(self.split_special.split(text or "") if self.split_special else [text or ""]):
                if k % 2:
                    parts.append(self.special[piece])
                elif piece:
                    found = self.find(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower())
                    new.update(filterfalse(self.words.__contains__, found))
                    parts.append(found)
            split.append(parts)
        if new:
            self.learn(new)
        get = self.words.__getitem__
        return [b"".join(b"".join(map(get, p)) if isinstance(p, list) else p.to_bytes(4, "little") for p in parts) for parts in split]

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def _vocabulary(shared) -> Vocabulary:
    """The vocabulary of a broadcast file, built once in each Python worker."""
    if shared.value not in _loaded:
        _loaded.clear()
        _loaded[shared.value] = Vocabulary(shared.value)
    return _loaded[shared.value]


def _share(spark: SparkSession, tokenizer: str):
    """The tokenizer file for all tasks: one vocabulary, a few MB at any size of input."""
    with open(tokenizer, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def decode(spark: SparkSession, ids: Column, tokenizer: str) -> Column:
    """The text of token ids, special tokens included; null or no ids give an empty text."""
    shared = _share(spark, tokenizer)

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(shared)
        return pa.array([vocabulary.decode(x.values.to_numpy()) if x.is_valid else "" for x in lists], pa.string())

    return text(ids)


@F.arrow_udf(StringType())
def ids_digest(lists: pa.Array) -> pa.Array:
    """SHA-256 of token ids as little-endian unsigned 32-bit numbers."""
    return pa.array([hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes() if x.is_valid else b"").hexdigest() for x in lists])


def encode_documents(documents: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``documents`` with ``ids`` (``array<int>``) and ``n_tokens``, in place of columns of these names.

    Ids are those of the tokenizer file without added special tokens; special tokens written out in
    a text count as such. A null or blank text has no ids."""
    documents = documents.drop("ids", "n_tokens")
    few_at_once(documents.sparkSession)
    shared = _share(documents.sparkSession, tokenizer)
    place = documents.columns.index(text_col)

    def add_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared)
        for batch in batches:
            for i, j in slices(batch.column(place)):
                part = batch.slice(i, j - i)
                coded = vocabulary.encode(part.column(place).to_pylist())
                offsets = np.cumsum([0, *(len(b) // 4 for b in coded)])
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "ids"])
        vocabulary.words.clear()  # the worker lives on for other jobs

    schema = StructType([*documents.schema.fields, StructField("ids", ArrayType(IntegerType()))])
    return documents.mapInArrow(add_ids, schema).withColumn("n_tokens", F.size("ids").cast("long"))


def round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and text."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)
    coded = encode_documents(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), tokenizer)
    return coded.select(
        "doc_id",
        "n_tokens",
        ids_digest("ids").alias("ids_sha256"),
        F.sha2(decode(spark, F.col("ids"), tokenizer).cast("binary"), 256).alias("decoded_sha256"),
    )
