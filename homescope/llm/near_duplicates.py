"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every distinct shingle set gets one signature per tree: a string of levels, each the minimum
of the set under another hash function. Two sets agree in a level with the probability of
their Jaccard similarity, so similar sets share long prefixes. Each tree is one sorted order
of its strings; a set's candidates are its neighbours there, those that share the longest
prefixes. Where sets are sparse, the neighbours hold all that share the shortest prefix.

Candidates are confirmed on full shingle sets. Each set's most often proposed partner comes
first; the other candidates are needed only where they would join different groups.

Where many sets share the shortest prefix, most of them are one group by then. Those outside
the largest group of such a crowd are compared with all of the crowd, in blocks and by full
sets, and only links that join groups are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.components import connected_components
from homescope.llm.phases import few_at_once, finished
from homescope.llm.words import shingles, slices, word_spans
from homescope.session import sized

TREES = 16
DEPTH = 8
SHORTEST_PREFIX = 4
NEIGHBOURS = 16
LARGEST_REGION = NEIGHBOURS  # of sets that share a shortest prefix and all meet as neighbours
BLOCK = 512

_HASHES = np.random.default_rng(5).integers(0, 1 << 63, (2, TREES * DEPTH)).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for start, stop in slices(batch["text"]):
        hashes, _, _, bounds = word_spans(batch["text"].slice(start, stop - start))
        for i in range(stop - start):
            yield shingles(hashes[bounds[i] : bounds[i + 1]], size)


def _signature(items: np.ndarray) -> bytes:
    """Two bytes a level, high byte first, so that strings sort level by level."""
    least = np.full(TREES * DEPTH, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(items), 4096):
        block = items[at : at + 4096, None] * _HASHES[0] + _HASHES[1]
        np.minimum(least, block.min(axis=0), out=least)
    return (least >> np.uint64(13)).astype(">u2").tobytes()


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (len(s), int(s.sum().view(np.int64)), int(np.bitwise_xor.reduce(s * s).view(np.int64)), _signature(s)) if len(s) else (0, None, None, None)
                for s in _shingle_sets(batch, size)
            ]
            n, k1, k2, sig = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n, pa.int64()), pa.array(k1, pa.int64()), pa.array(k2, pa.int64()), pa.array(sig, pa.binary())],
                ["id", "n_shingles", "k1", "k2", "signature"],
            )

    return sign


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of rows at most NEIGHBOURS apart in a sorted order that share the shortest prefix.

    If even the row NEIGHBOURS before shares it, the region is dense: a row then pairs with those
    that share more levels than that one does, and with the row next to it."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        new = 0 if held is None else len(held)
        ids, trees = rows["id"].to_numpy(), rows["tree"].to_numpy()
        levels = np.frombuffer(b"".join(rows["key"]), ">u2").reshape(-1, DEPTH)

        def shared(at: np.ndarray, apart: int) -> np.ndarray:
            same = (levels[at] == levels[at - apart]) & (trees[at] == trees[at - apart])[:, None]
            return np.cumprod(same, axis=1).sum(axis=1)

        least = np.full(len(rows), SHORTEST_PREFIX)
        far = np.arange(max(new, NEIGHBOURS), len(rows))
        least[far] = np.maximum(least[far], shared(far, NEIGHBOURS) + 1)
        for apart in range(1, min(NEIGHBOURS, len(rows) - 1) + 1):
            at = np.arange(max(new, apart), len(rows))
            at = at[shared(at, apart) >= (least[at] if apart > 1 else SHORTEST_PREFIX)]
            if len(at):
                a, b = ids[at - apart], ids[at]
                yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})
        held = rows.tail(NEIGHBOURS)


def _shingle_items(documents: DataFrame, size: int) -> DataFrame:
    """``id`` and ``items``, the packed shingle set of each document."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([s.tobytes() for s in _shingle_sets(batch, size)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], packed], ["id", "items"])

    return finished(documents.mapInArrow(sets, "id long, items binary"))


def _confirmed(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have 100 * intersection >= percent * union."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(a: bytes, b: bytes) -> bool:
            x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)

        return pd.Series([one(a, b) for a, b in zip(left, right)], dtype=bool)

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    items = _shingle_items(documents.join(wanted, "id", "left_semi"), size)
    left = items.select(F.col("id").alias("a"), F.col("items").alias("left"))
    right = items.select(F.col("id").alias("b"), F.col("items").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b")


def _possible(percent: int):
    """The rows of a block that may link two groups: pairs that agree in as many levels as similar
    sets do, six standard deviations allowed, and that share no shortest prefix in an earlier tree."""
    levels, share = TREES * DEPTH, percent / 100
    least = levels * share - 6 * (levels * share * (1 - share)) ** 0.5

    def possible(table: pa.Table) -> pa.Table:
        tree = table["tree"][0].as_py()
        ids, groups, outside = (table[c].to_numpy() for c in ("id", "group", "outside"))
        signed = np.frombuffer(b"".join(table["signature"].to_pylist()), "<u2").reshape(-1, levels)
        left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
        found = np.zeros(len(ids), bool)
        for at in range(0, len(left), 32):
            some = left[at : at + 32]
            same = signed[some, None] == signed[None, right]
            a, b = np.nonzero((same.sum(axis=2) >= least) & (groups[some, None] != groups[None, right]))
            prefixes = same[a, b].reshape(-1, TREES, DEPTH)[:, :, :SHORTEST_PREFIX].all(axis=2)
            first = prefixes.argmax(axis=1) == tree
            found[some[a[first]]] = True
            found[right[b[first]]] = True
        return table.select(["tree", "prefix", "i", "j", "id", "group", "outside"]).filter(pa.array(found))

    return possible


def _joining(percent: int):
    """Links between the groups of a block, as many as connect those that similar sets connect."""

    def joining(table: pa.Table) -> pa.Table:
        groups, outside = table["group"].to_numpy(), table["outside"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["items"].to_pylist()]
        names, group = np.unique(groups, return_inverse=True)
        root = np.arange(len(names))
        left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
        links = []
        if len(left) and len(right):
            sizes = np.array([len(sets[r]) for r in right])
            items, code = np.unique(np.concatenate([sets[r] for r in right]), return_inverse=True)
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            for row in left:
                held = np.isin(items, sets[row], assume_unique=True)
                both = np.add.reduceat(held[code].astype(np.int64), starts)
                for other in np.unique(group[right[100 * both >= percent * (len(sets[row]) + sizes - both)]]):
                    a, b = root[group[row]], root[other]
                    if a != b:
                        root[root == b] = a
                        links.append((names[group[row]], names[other]))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return joining


def _crowd_links(crowded: DataFrame, sets: DataFrame, groups: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Links between different groups of a crowd, the sets that share a shortest prefix of a tree;
    None if every crowd is one group."""
    named = groups.withColumnRenamed("node", "id")
    held = crowded.join(named, "id", "left").select("tree", "prefix", "id", F.coalesce("component", "id").alias("group"))
    held = finished(held)
    parts = held.groupBy("tree", "prefix", "group").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("tree", "prefix").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("group", F.struct("n", "group")).alias("main")).where("n > most")
    mixed = sized(mixed.select("tree", "prefix", "main", F.ceil(F.col("n") / BLOCK).alias("all_blocks"), F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("outside_blocks")))
    if mixed.isEmpty():
        return None
    rows = held.join(mixed, ["tree", "prefix"]).join(sets.select("id", "signature"), "id")
    place = F.xxhash64("id")

    def dealt(rows: DataFrame, outside: bool) -> DataFrame:
        own, other = ("i", "j") if outside else ("j", "i")
        own_blocks, other_blocks = ("outside_blocks", "all_blocks") if outside else ("all_blocks", "outside_blocks")
        placed = rows.withColumn(own, F.pmod(place, own_blocks)).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1)))
        return placed.select("tree", "prefix", "i", "j", "id", "group", F.lit(outside).alias("outside"), "signature")

    blocks = dealt(rows.where("group <> main"), True).unionByName(dealt(rows, False))
    task = ["tree", "prefix", "i", "j"]
    kept = "tree int, prefix binary, i long, j long, id long, `group` long, outside boolean"
    possible = finished(blocks.groupBy(task).applyInArrow(_possible(percent), kept))
    items = _shingle_items(documents.join(possible.select("id").distinct(), "id", "left_semi"), size)
    return finished(possible.join(items, "id").groupBy(task).applyInArrow(_joining(percent), "a long, b long"))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id``, ``kept`` for every row of ``documents``.

    Documents are linked when the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is ``percent`` / 100 or more; a group is all that links reach, named by its
    smallest id, which is the row kept. Ids are whole numbers, one row each; of rows that repeat
    an id all are returned alike. A text with fewer words is one shingle. Null or wordless texts
    have no shingles, link with nothing and are kept. Other columns are ignored.

    A pair at the threshold 0.85 is proposed by at least one tree with a probability above
    0.9999 (above 0.999 at 0.8); no pair below the threshold is linked.
    """
    few_at_once(documents.sparkSession)
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = finished(rows.mapInArrow(_sign(shingle_words), "id long, n_shingles long, k1 long, k2 long, signature binary"))

    sets = finished(signed.where("n_shingles > 0").groupBy("k1", "k2", "n_shingles").agg(F.min("id").alias("id"), F.first("signature").alias("signature")))
    width = 2 * DEPTH
    keys = sets.select(
        "id",
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("tree"), F.expr(f"substring(signature, {t * width + 1}, {width})").alias("key")) for t in range(TREES)])
        ).alias("k"),
    ).select("k.tree", "k.key", F.substring("k.key", 1, 2 * SHORTEST_PREFIX).alias("prefix"), "id")
    crowds = sized(keys.groupBy("tree", "prefix").agg(F.count("*").alias("n")).where(F.col("n") > LARGEST_REGION))
    crowded = keys.join(crowds, ["tree", "prefix"], "left")
    # Rows that share a shortest prefix lie in one partition, unless they are a crowd.
    spread = [F.when(F.col("n").isNotNull(), F.col(c)) for c in ("key", "id")]
    ordered = crowded.repartitionByRange("tree", "prefix", *spread).select("tree", "key", "id").sortWithinPartitions("tree", "key", "id")
    votes = ordered.mapInPandas(_neighbours, "a long, b long").where("a < b").groupBy("a", "b").agg(F.count("*").alias("votes"))
    candidates = finished(votes)

    best = candidates.groupBy("b").agg(F.max_by("a", F.struct("votes", -F.col("a"))).alias("a")).select("a", "b")
    links = finished(_confirmed(best, rows, shingle_words, percent))
    groups = connected_components(links)

    def label(pairs: DataFrame, end: str) -> DataFrame:
        named = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
        return pairs.join(named, end, "left").withColumn(f"{end}_group", F.coalesce(f"{end}_group", end))

    rest = label(label(candidates.join(best, ["a", "b"], "left_anti"), "a"), "b").where("a_group <> b_group").select("a", "b")
    more = _confirmed(finished(rest), rows, shingle_words, percent)
    links = finished(links.unionByName(more))
    groups = connected_components(links)
    joining = _crowd_links(keys.join(crowds, ["tree", "prefix"]), sets, groups, rows, shingle_words, percent)
    if joining is not None:
        groups = connected_components(links.unionByName(joining))

    classes = sets.select("k1", "k2", "n_shingles", F.col("id").alias("node")).join(groups, "node", "left")
    classes = classes.select("k1", "k2", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    out = signed.drop("signature").join(classes, ["k1", "k2", "n_shingles"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), 3, 85)
