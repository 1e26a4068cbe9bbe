"""Passages repeated within and across documents, found by an exact similarity join of paragraphs.

A paragraph ends with its line, or earlier at a cut that the words around it decide: the same
passage is cut alike wherever it stands. Its five-word shingles have one order for all paragraphs,
roughly from rare to common. Two similar sets hold their first common shingle among the first few
of both. Paragraphs that share one of these get keys of several shingles each, chosen so that any
two similar sets have a key in common. Those that do are compared by exact Jaccard similarity: no
similar pair is missed, and few others are compared. Similar paragraphs are clustered into
components. The first paragraph of a component stays, the others go if enough of them follow each
other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from homescope.llm.components import connected_components
from homescope.llm.keys import with_row_keys
from homescope.llm.phases import few_at_once, finished
from homescope.llm.words import mix, power, shingles, slices, word_spans

SHINGLE = 5
PERCENT = 80
ORDER_DOCUMENTS = 10_000
MOST_COMMON = 200_000
MOST_KEYS = 15
BLOCK = 1_000
CUT_REACH = 6
SHORTEST_RUN = 15
LISTED = ("id", "at", "n_words", "start", "stop", "content")

_FACTOR = 0xD6E8FEB86659FD93
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _paragraphs(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The paragraphs of a slice of texts, and the hashes of all its words."""
    words, starts, ends, bounds = word_spans(texts)
    lengths = np.array([0 if t is None else t for t in pc.binary_length(texts).to_pylist()], np.int64)
    text_start = np.concatenate(([0], np.cumsum(lengths + 1)))[:-1]
    n = len(words)
    if not n:
        return {k: np.empty(0, np.int64) for k in ("row", "at", "n_words", "start", "stop")} | {"content": np.empty(0, np.uint64)}, words
    lines = np.concatenate([np.flatnonzero(np.frombuffer(t or b"", np.uint8) == 10) + s for t, s in zip(texts.cast(pa.large_binary()).to_pylist(), text_start)] + [text_start[1:] - 1])
    line = np.searchsorted(np.sort(lines), starts)
    # A cut stands where two words have the lowest value for CUT_REACH words to both sides. Texts lie
    # that far apart, so that a text is cut alike whatever texts are read with it.
    after = np.append(words[1:], np.uint64(0))
    after[bounds[1:][bounds[1:] > 0] - 1] = 0
    value = mix(words + after * np.uint64(3))
    place = np.arange(n) + CUT_REACH * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    padded = np.full(n + CUT_REACH * len(bounds), np.iinfo(np.uint64).max)
    padded[place] = value
    cut = np.ones(n, bool)
    for k in range(1, CUT_REACH + 1):
        cut &= (value < padded[place - k]) & (value <= padded[place + k])
    cut[0] = True
    cut[1:] |= line[1:] != line[:-1]
    first = np.flatnonzero(cut)
    last = np.append(first[1:], n)
    size = last - first
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * power(_FACTOR, n), out=sums[1:])
    content = mix((sums[last] - sums[first]) * power(_INVERSE, n)[first] + size.astype(np.uint64))
    row = np.searchsorted(bounds, first, "right") - 1
    found = {"row": row, "at": first - bounds[row], "n_words": size, "start": starts[first] - text_start[row], "stop": ends[last - 1] - text_start[row]}
    return found | {"content": content}, words


def _list_paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j in slices(batch["text"]):
            found, _ = _paragraphs(batch["text"].slice(i, j - i))
            found["id"] = batch["id"].slice(i, j - i).to_numpy()[found["row"]]
            found["content"] = found["content"].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[c]) for c in LISTED], list(LISTED))


def _paragraph_shingles(found: dict[str, np.ndarray], words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of different paragraphs with a whole shingle; then all their shingles, repeats
    included, as the number of the paragraph among these and a hash."""
    _, once = np.unique(found["content"], return_index=True)
    once = once[found["n_words"][once] >= SHINGLE]
    counts = found["n_words"][once] - SHINGLE + 1
    first = (np.cumsum(found["n_words"]) - found["n_words"])[once]
    at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
    items = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        items = items * np.uint64(0x2545F4914F6CDD1D) + words[at + k]
    return once, np.repeat(np.arange(len(once)), counts), mix(items)


def _all_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j in slices(batch["text"]):
            found, words = _paragraphs(batch["text"].slice(i, j - i))
            once, owner, items = _paragraph_shingles(found, words)
            yield pa.RecordBatch.from_arrays([pa.array(items.view(np.int64)), pa.array(found["content"][once][owner].view(np.int64))], ["key", "content"])


def _common_shingles(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several paragraphs share and how many do, by hash, as some of the documents show.

    They only say which shingles come last in the order. Any order finds all similar paragraphs;
    with this one, fewer others are compared.
    """
    every = -(-rows.count() // ORDER_DOCUMENTS) or 1
    some = rows.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).mapInArrow(_all_keys, "key long, content long").distinct()
    counted = some.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").orderBy(F.desc("n"), "key").limit(MOST_COMMON).toArrow()
    keys = counted["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], counted["n"].to_numpy()[order]


def _first_keys(common: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The first shingles of every paragraph, as many as hold one that any similar paragraph has
    among its own first; once for equal paragraphs of a slice."""

    def first_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, shares = common.value
        known, shares = np.append(known, np.uint64(0)), np.append(shares, 0)
        for batch in batches:
            for i, j in slices(batch["text"]):
                found, words = _paragraphs(batch["text"].slice(i, j - i))
                once, owner, items = _paragraph_shingles(found, words)
                at = np.searchsorted(known[:-1], items)
                order = np.lexsort((items, np.where(known[at] == items, shares[at], 0), owner))
                owner, items = owner[order], items[order]
                new = np.ones(len(items), bool)
                new[1:] = (items[1:] != items[:-1]) | (owner[1:] != owner[:-1])
                owner, items = owner[new], items[new]
                size = np.bincount(owner, minlength=len(once))
                place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
                kept = place <= np.repeat(size + -PERCENT * size // 100, size)
                owner, items = once[owner[kept]], items[kept]
                ids = batch["id"].slice(i, j - i).to_numpy()[found["row"][owner]]
                yield pa.RecordBatch.from_arrays([pa.array(items.view(np.int64)), pa.array(found["content"][owner].view(np.int64)), pa.array(ids)], ["key", "content", "id"])

    return first_keys


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of the paragraphs of each text that are listed in ``contents``."""
    for batch in batches:
        for i, j in slices(batch["text"]):
            found, words = _paragraphs(batch["text"].slice(i, j - i))
            content = found["content"].view(np.int64)
            _, once = np.unique(content, return_index=True)
            once = once[np.isin(content[once], batch["contents"].slice(i, j - i).flatten().to_numpy())]
            first = np.concatenate(([0], np.cumsum(found["n_words"])))
            packed = [shingles(words[first[k] : first[k + 1]], SHINGLE).tobytes() for k in once]
            yield pa.RecordBatch.from_arrays([pa.array(content[once]), pa.array(packed, pa.binary())], ["content", "items"])


def _size_class(size: int) -> tuple[int, int]:
    """The smallest and largest set size that count as ``size``: itself below 32, a range of up to 6% above."""
    step = 1 << max(0, size.bit_length() - 5)
    return size - size % step, size - size % step + step - 1


@cache
def _choices(size: int) -> list[tuple[int, np.ndarray]]:
    """For each class of sizes that similar sets can have: its number together with that of ``size``, and
    which of a set's shingles in order make its keys.

    Sets of two classes must share ``shared`` shingles. The first ``taken`` of those they share then stand
    among the first size - shared + taken of each, so one choice of ``taken`` of these is the same in both.
    There are up to MOST_KEYS choices, more only where single shingles give more.
    """
    low, high = _size_class(size)
    found, other = [], -(-PERCENT * low // 100)
    while other * PERCENT <= 100 * high:
        least, most = _size_class(other)
        shared = -(-PERCENT * (low + least) // (100 + PERCENT))
        apart, taken = max(high, most) - shared, 1
        while taken < shared and comb(apart + taken + 1, apart) <= MOST_KEYS:
            taken += 1
        if shared <= size:
            found.append((min(low, least) << 32 | max(low, least), np.array(list(combinations(range(size - shared + taken), taken)))))
        other = most + 1
    return found


def _set_keys(common: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keys of shingle sets, of which any two similar sets have one in common: several shingles each."""

    def set_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, shares = common.value
        known, shares = np.append(known, np.uint64(0)), np.append(shares, 0)
        for batch in batches:
            content, packed = batch["content"].to_numpy(), batch["items"].to_pylist()
            sizes = np.array([len(p) // 8 for p in packed])
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                items = np.frombuffer(b"".join(packed[i] for i in own), np.uint64).reshape(-1, size)
                at = np.searchsorted(known[:-1], items)
                order = np.lexsort((items, np.where(known[at] == items, shares[at], 0)), axis=1)
                items = mix(np.take_along_axis(items, order, 1) + np.uint64(1))
                for classes, chosen in _choices(size):
                    keys = mix(items[:, chosen].sum(axis=2, dtype=np.uint64) + np.uint64(classes))
                    yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(content[own], keys.shape[1]))], ["key", "content"])

    return set_keys


@F.pandas_udf(BooleanType())
def _similar(left: pd.Series, right: pd.Series) -> pd.Series:
    def one(a: bytes, b: bytes) -> bool:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= PERCENT * (len(x) + len(y) - both)

    return pd.Series([one(a, b) for a, b in zip(left, right)], dtype=bool)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of contents whose shingle sets are similar."""
    left, right = (sets.select(F.col("content").alias(end), F.col("items").alias(name)) for end, name in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").where(_similar("left", "right")).select("a", "b")


def _held_by_several(sets: DataFrame, common: Broadcast) -> DataFrame:
    """``key``, ``content``, ``hub``: the keys that several contents have, and the smallest of these."""
    keyed = sets.mapInArrow(_set_keys(common), "key long, content long").repartition("key")
    mixed = keyed.groupBy("key").agg(F.min("content").alias("hub"), F.max("content").alias("other")).where("hub <> other")
    return finished(keyed.join(mixed.select("key", "hub"), "key"))


def _with_groups(held: DataFrame, groups: DataFrame) -> DataFrame:
    """``held`` with the group of each content, and whether it is ``outside`` that of its key's hub."""
    for end in ("content", "hub"):
        named = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
        held = held.join(named, end, "left").withColumn(f"{end}_group", F.coalesce(f"{end}_group", end))
    return held.withColumn("outside", F.col("content_group") != F.col("hub_group"))


def _alike(rows: DataFrame) -> DataFrame:
    """``node``, ``component``: different paragraph contents that belong together."""
    common = rows.sparkSession.sparkContext.broadcast(_common_shingles(rows))
    keyed = rows.mapInArrow(_first_keys(common), "key long, content long, id long").repartition("key")
    # Counting ids keeps both uses of the keys on the same columns, so that they are shuffled once.
    mixed = keyed.groupBy("key").agg(F.min("content").alias("hub"), F.max("content").alias("other"), F.count("id").alias("n")).where("hub <> other and n > 1")
    near = finished(keyed.join(mixed.select("key", "hub"), "key").groupBy("key", "content", "hub").agg(F.min("id").alias("id")))

    wanted = near.groupBy("content").agg(F.min("id").alias("id")).groupBy("id").agg(F.collect_list("content").alias("contents"))
    sets = finished(rows.join(wanted, "id").mapInArrow(_shingles, "content long, items binary").dropDuplicates(["content"]))
    held = _held_by_several(sets, common)
    links = finished(_confirmed(held.where("content <> hub").select(F.col("content").alias("a"), F.col("hub").alias("b")).distinct(), sets))

    # Most that belongs together is linked by now. The rest of a key meets its other groups, in blocks.
    held = finished(_with_groups(held, connected_components(links)))
    sizes = held.groupBy("key").agg(F.ceil(F.count_if("outside") / BLOCK).alias("blocks")).where("blocks > 0")
    dealt = held.join(sizes, "key")
    left = dealt.where("outside").select("key", F.pmod(F.xxhash64("content"), "blocks").alias("block"), F.col("content").alias("a"), F.col("content_group").alias("a_group"))
    right = dealt.where("content <> hub").select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("content").alias("b"), F.col("content_group").alias("b_group"), "outside")
    apart = left.join(right, ["key", "block"]).where("a_group <> b_group and (a < b or not outside)").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = links.unionByName(_confirmed(apart.distinct(), sets))
    found = connected_components(links)
    common.destroy()
    return found


def repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``removed`` and ``removed_words`` for documents that repeat a passage.

    ``removed`` lists the passages to drop as byte ranges (``start``, ``stop``) of the text in
    UTF-8, in order. Paragraphs belong together if they have the same words, ignoring the case of
    A-Z, or a Jaccard similarity of PERCENT / 100 or more on SHINGLE-word shingles. The first
    one by id and position stays. Others go where they and their neighbours that go have
    SHORTEST_RUN words or more in a row, so short phrases stay. Null and wordless texts repeat
    nothing. Ids are whole numbers, one row each.
    """
    few_at_once(documents.sparkSession)
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    groups = finished(_alike(rows)).withColumnRenamed("node", "content")
    listed = rows.mapInArrow(_list_paragraphs, ", ".join(f"{c} long" for c in LISTED))
    named = listed.join(groups, "content", "left").withColumn("group", F.coalesce("component", "content")).drop("component", "content")
    first = named.groupBy("group").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    in_order = Window.partitionBy("id").orderBy("at")
    again = (
        named.join(first, "group")
        .withColumn("turn", F.row_number().over(Window.partitionBy("id", "group").orderBy("at")))
        .where((F.col("id") > F.col("first")) | (F.col("turn") > 1))
    )
    runs = (
        again.withColumn("joins", F.col("at") == F.lag(F.col("at") + F.col("n_words")).over(in_order))
        .withColumn("run", F.sum(F.when(F.col("joins"), 0).otherwise(1)).over(in_order))
        .groupBy("id", "run")
        .agg(F.sum("n_words").alias("words"), F.min("start").alias("start"), F.max("stop").alias("stop"))
        .where(F.col("words") >= SHORTEST_RUN)
    )
    spans = runs.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("removed"), F.sum("words").alias("removed_words"))
    return finished(spans.withColumnRenamed("id", id_col))


def drop_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without the passages that ``repeated_passages`` finds, and with its columns
    ``removed`` and ``removed_words`` in place of any of these names: empty and 0 where nothing
    is repeated. A text that only repeats others becomes empty. Rows that share an id or have none
    are texts of their own: the first keeps what the others repeat."""

    @F.arrow_udf("string")
    def without(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, removed):
            if not spans.is_valid or not text.is_valid:
                out.append(text.as_py())
                continue
            raw, parts, at = text.as_py().encode(), [], 0
            for span in spans.as_py():
                parts.append(raw[at : span["start"]])
                at = span["stop"]
            out.append(b"".join([*parts, raw[at:]]).decode().strip())
        return pa.array(out, pa.string())

    kept = with_row_keys(documents.drop("removed", "removed_words"), "row_key", id_col, text_col)
    spans = repeated_passages(kept, "row_key", text_col)
    return (
        kept.join(spans, "row_key", "left")
        .drop("row_key")
        .withColumn(text_col, without(text_col, "removed"))
        .withColumn("removed", F.coalesce("removed", F.array().cast("array<struct<start:bigint,stop:bigint>>")))
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier document or place already has."""
    return drop_passages(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
