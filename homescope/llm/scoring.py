"""Texts scored by a Katz backoff language model learned from the corpus.

Counts of words and of word pairs are reduced by Good-Turing discounts. A pair that was seen has
its discounted share of its first word's followers; any other word shares what is left, in
proportion to its own probability, by a weight that makes all followers of a word sum to 1. What
the discounts leave of the single words belongs to all unknown words together. Where they leave
less than half an occurrence, half an occurrence is added.

All pairs of all words are counted, known by 64-bit hashes. The corpus is dealt into parts of a
fixed size, the hashes into ranges. Each part sends every range its own counts in one row and
gets the corpus's counts back in the same order, so neither a frequent word nor a large
vocabulary meets in one task. Backoff weights are summed and returned the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.language import fold
from homescope.llm.phases import few_at_once, stored
from homescope.llm.words import slices, word_spans

PART_BYTES = 8 << 20
DISCOUNTED = 5
END = np.uint64(1)
WORD, PAIR, FOLLOWERS = 0, 1, 2
SENT = "part long, kind int, range long, keys array<long>, sums array<double>"
RETURNED = "part long, kind int, range long, sums array<double>, first array<boolean>, tally array<long>"


class Part:
    """Tokens of a part's texts in order, each text closed by END, and its different words and pairs.
    A text's first token follows an END."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        texts, found, sizes = texts.combine_chunks(), [], []
        for i, j in slices(texts):
            words, _, _, bounds = word_spans(texts.slice(i, j - i))
            found.append(np.insert(words, bounds[1:], END))
            sizes.append(np.diff(bounds) + 1)
        tokens, self.sizes = np.concatenate(found), np.concatenate(sizes)
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.before = np.roll(self.word, 1)
        together = np.roll(tokens, 1) ^ (tokens << np.uint64(23) | tokens >> np.uint64(41))
        self.pairs, self.place, self.pair = np.unique(together, return_index=True, return_inverse=True)


def _sent(part: int, kind: int, keys: np.ndarray, sums: list[np.ndarray], bits: int) -> pa.Table:
    """A row for each range of hashes that ``keys``, in order, reach; a range is their first ``bits`` bits."""
    ranges, start = np.unique(keys >> np.uint64(64 - bits), return_index=True)
    ends = np.append(start, len(keys))
    # One range after the other, and within each all of its first sums before its second ones.
    order = np.argsort(np.tile(np.repeat(np.arange(len(ranges)), np.diff(ends)), len(sums)), kind="stable")
    return pa.table(
        {
            "part": np.full(len(ranges), part),
            "kind": np.full(len(ranges), kind, np.int32),
            "range": ranges.astype(np.int64),
            "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64))),
            "sums": pa.ListArray.from_arrays(pa.array(ends * len(sums), pa.int32()), pa.array(np.concatenate(sums).astype(np.float64)[order])),
        }
    )


def _summed(table: pa.Table) -> pa.Table:
    """For one range, each part's row with the sums over all parts. ``first`` marks every key in one part only;
    ``tally`` has, in one row, the sum and number of all keys and how many have the sum 1, 2, ..."""
    table = table.sort_by("part").combine_chunks()
    keys, sizes = table["keys"].combine_chunks().flatten().to_numpy(), table["keys"].combine_chunks().value_lengths().to_numpy()
    sums = table["sums"].combine_chunks().flatten().to_numpy()
    width = len(sums) // len(keys)
    _, first, at = np.unique(keys, return_index=True, return_inverse=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    begins = (np.cumsum(sizes) - sizes)[row]
    out = np.empty(len(sums))
    for k in range(width):
        place = begins * width + k * sizes[row] + np.arange(len(keys)) - begins
        total = np.bincount(at, sums[place])
        out[place] = total[at]
        if not k:
            seen = total[total > 0]
            tally = [int(seen.sum()), len(seen), *(int((seen == r).sum()) for r in range(1, DISCOUNTED + 2))]
    once = np.zeros(len(keys), bool)
    once[first] = True
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return pa.table(
        {
            **{name: table[name] for name in ("part", "kind", "range")},
            "sums": pa.ListArray.from_arrays(pa.array(ends * width, pa.int32()), pa.array(out)),
            "first": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(once)),
            "tally": pa.array([tally, *[None] * (len(sizes) - 1)], pa.list_(pa.int64())),
        }
    )


def _returned(table: pa.Table, kind: int, column: str = "sums", width: int = 1) -> list[np.ndarray]:
    """What all ranges returned to a part, ``width`` numbers for each of its keys, in their order."""
    rows = table.filter(pc.equal(table["kind"], kind)).sort_by("range")[column]
    found = [row.values.to_numpy(zero_copy_only=False).reshape(width, -1) for row in rows]
    return list(np.concatenate(found, axis=1))


def discounts(counts: dict[int, int]) -> np.ndarray:
    """Katz's factors for counts 0 to DISCOUNTED, from the numbers of things seen once, twice, ...
    Larger counts keep all of theirs. Where these numbers give no factor between 0 and 1, as in
    very small corpora, a count loses half an occurrence."""
    n = [0.0, *(float(counts.get(r, 0)) for r in range(1, DISCOUNTED + 2))]
    kept = np.ones(DISCOUNTED + 1)
    common = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 1.0
        factor = (ratio - common) / (1 - common) if common < 1 else 1.0
        kept[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return kept


def _discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, kept[np.minimum(counts, DISCOUNTED).astype(int)], 1.0)


def score_documents(documents: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """``id_col``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` for every row.

    The model learns from the rows where ``learns`` holds. Tokens are words in lower case (A-Z) and
    an end; ``n_known`` counts those seen in training, ``train_tokens`` all of training.
    ``score`` is the model's log10 probability of the text, ``base_score`` that of single words
    with half an occurrence added to each. A null text is empty: one end. With nothing to learn
    from, all texts have the probability 1 of unknown words. Rows are dealt into parts of about
    ``part_bytes`` of text, each small enough for one task's memory. Rows that share an id or have
    none are scored each. Other columns are ignored.
    """
    few_at_once(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    parts = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // part_bytes + 1
    bits = parts.bit_length() + 2
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts)))

    def count(table: pa.Table) -> pa.Table:
        own, part = Part(table["text"]), table["part"][0].as_py()
        learned = np.repeat(table["learns"].to_numpy().astype(float), own.sizes)
        return pa.concat_tables(_sent(part, kind, keys, [np.bincount(at, learned)], bits) for kind, keys, at in ((WORD, own.words, own.word), (PAIR, own.pairs, own.pair)))

    counts = stored(dealt.groupBy("part").applyInArrow(count, SENT).groupBy("kind", "range").applyInArrow(_summed, RETURNED))
    tallies = {r["kind"]: r[1:] for r in counts.where("tally is not null").groupBy("kind").agg(*[F.sum(F.get("tally", F.lit(i))) for i in range(DISCOUNTED + 3)]).collect()}
    (total, distinct, *seen_words), (_, _, *seen_pairs) = (tallies.get(kind, [0] * (DISCOUNTED + 3)) for kind in (WORD, PAIR))
    kept, pair_kept = (discounts(dict(enumerate(seen, 1))) for seen in (seen_words, seen_pairs))
    taken = total - sum(r * n * (1 - kept[r]) for r, n in enumerate(seen_words[:DISCOUNTED], 1))
    whole = max(total, taken + 0.5)
    unknown = 1 - taken / whole if total else 1.0

    def follow(table: pa.Table, known: pa.Table) -> pa.Table:
        """For each word of a part, over the pairs that are first met here: their discounted
        counts, and the probabilities of their second words alone."""
        own = Part(table["text"])
        (words,), (pairs,), (first,) = _returned(known, WORD), _returned(known, PAIR), _returned(known, PAIR, "first")
        new = np.flatnonzero(first & (pairs > 0))
        before, word = own.before[own.place[new]], own.word[own.place[new]]
        sums = [np.bincount(before, x, len(own.words)) for x in (_discounted(pairs[new], pair_kept), _discounted(words[word], kept) / whole)]
        return _sent(table["part"][0].as_py(), FOLLOWERS, own.words, sums, bits)

    followers = dealt.groupBy("part").cogroup(counts.drop("tally").groupBy("part")).applyInArrow(follow, SENT)
    followers = stored(followers.groupBy("kind", "range").applyInArrow(_summed, RETURNED).select("part", "kind", "range", "sums"))

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        own = Part(table["text"])
        (words,), (pairs,), (taken, lower) = _returned(known, WORD), _returned(known, PAIR), _returned(known, FOLLOWERS, width=2)
        room = np.maximum(words, taken + 0.5)
        backoff = np.where(words > 0, (1 - taken / room) / np.maximum(1 - lower, unknown), 1.0)
        alone = np.where(words > 0, _discounted(words, kept) / whole, unknown)
        together = pairs[own.pair]
        chance = np.where(together > 0, _discounted(together, pair_kept) / room[own.before], backoff[own.before] * alone[own.word])
        base = np.log10((words + 0.5) / (total + 0.5 * (distinct + 1)))
        start = np.cumsum(own.sizes) - own.sizes
        known_tokens, base_score, scores = (np.add.reduceat(x, start) for x in ((words > 0).astype(np.int64)[own.word], base[own.word], np.log10(chance)))
        return pa.table({"id": table["id"], "n_tokens": own.sizes, "n_known": known_tokens, "base_score": base_score, "score": scores})

    kind = rows.schema["id"].dataType.simpleString()
    known = counts.select("part", "kind", "range", "sums").unionByName(followers)
    scored = dealt.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model learned from four fifths of them."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = fold("doc_id", 5) == 1
    scores = score_documents(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
