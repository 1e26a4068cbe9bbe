"""Near-duplicate vectors by a forest of random projections.

In each of several trees the vectors of a label are split again and again along random
directions. Vectors close to a split go to both sides. How close follows from the distance that
two linked vectors typically have along the direction, so a split parts few links, and
what one tree parts another keeps together. Where most vectors lie that close, as in a tight
family, splitting ends, however large the leaf is. All vectors of a leaf are compared with each
other by exact cosine; a pair that meets in several leaves counts in the first one only.

The splits are fitted on a bounded sample; every vector is sorted into leaves and compared.
Large leaves are dealt out as pairs of blocks, so no task holds a whole crowd, and a crowd's
links are counted without a row for each of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.components import connected_components
from homescope.llm.phases import finished
from homescope.session import cut_lineage

TREES = 4
SAMPLE = 50_000
LEAF = 1_000
SMALLEST_SAMPLED_LEAF = 16
DIRECTIONS = 8
WORTHWHILE = 0.9
BLOCK = 2_048
TREE_SHIFT = 40


def _grow(sample: np.ndarray, rows: float, reach: float, exact: bool, rng: np.random.Generator, tree: dict, node: int) -> None:
    """Splits below ``node``: direction, cut, margin and the two nodes that follow. Of a few random
    directions between two vectors the one with the fewest comparisons after the split is taken,
    if it saves any. ``reach`` is the largest distance of linked vectors."""
    n = len(sample)
    if rows <= LEAF or n < 2 * SMALLEST_SAMPLED_LEAF:
        return
    ends = rng.integers(0, n, (2, DIRECTIONS))
    directions = sample[ends[0]] - sample[ends[1]]
    lengths = np.linalg.norm(directions, axis=1)
    spread = np.sqrt(sample.var(axis=0).sum())
    fewest, chosen = WORTHWHILE, None
    for direction in directions[lengths > 1e-9] / lengths[lengths > 1e-9, None]:
        along = np.sort(sample @ direction)
        # Links point in all directions alike, or in those in which the vectors themselves differ.
        part = 1.0 if exact else max(along.std() / max(spread, 1e-9), sample.shape[1] ** -0.5)
        margin = reach * min(1.0, part) / 2 + 1e-6
        cuts = along[np.linspace(0.1 * n, 0.9 * n, 33).astype(int)]
        left = np.searchsorted(along, cuts + margin, "right") / n
        right = 1 - np.searchsorted(along, cuts - margin, "right") / n
        compared = left**2 + right**2
        at = compared.argmin()
        if compared[at] < fewest:
            fewest, chosen = compared[at], (direction, float(cuts[at]), margin)
    if chosen is None:
        return
    direction, cut, margin = chosen
    below = 2 * len(tree) + 2
    tree[node] = (direction, cut, margin, below, below + 1)
    along = sample @ direction
    for child, part in ((below, sample[along <= cut + margin]), (below + 1, sample[along > cut - margin])):
        _grow(part, rows * len(part) / n, reach, exact, rng, tree, child)


def _leaves(tree: dict, vectors: np.ndarray) -> list[list[int]]:
    """For each vector the leaves that hold it."""
    found: list[list[int]] = [[] for _ in vectors]
    open_nodes = [(1, np.arange(len(vectors)))]
    while open_nodes:
        node, rows = open_nodes.pop()
        if node not in tree:
            for r in rows.tolist():
                found[r].append(node)
        elif len(rows):
            direction, cut, margin, left, right = tree[node]
            along = vectors[rows] @ direction
            open_nodes += [(left, rows[along <= cut + margin]), (right, rows[along > cut - margin])]
    return [sorted(f) for f in found]


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = np.asarray(column.flatten(), np.float64).reshape(-1, width)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that the links (a, b) reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links within a block or between two blocks of one leaf: a count for each vector, and as
        many links as are needed to connect what is linked."""
        leaf, i, j = (table[c][0].as_py() for c in ("leaf", "i", "j"))
        table = table.sort_by("id")
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        held = table["leaves"].to_pylist()
        leaves = np.full((len(ids), max(map(len, held))), -1)
        for row, own in enumerate(held):
            leaves[row, : len(own)] = own
        vectors = _matrix(table["vector"], len(table["vector"][0]))
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        links, ends = np.zeros(len(ids), np.int64), []
        for at in range(0, len(left), 256):
            near = vectors[left[at : at + 256]] @ vectors[right].T >= threshold
            a, b = np.nonzero(near)
            a, b = left[a + at], right[b]
            if i == j:
                a, b = a[a < b], b[a < b]
            first = np.full(len(a), -1)
            for column in range(leaves.shape[1] - 1, -1, -1):
                own = leaves[a, column]
                shared = (own >= 0) & (own[:, None] == leaves[b]).any(axis=1)
                first[shared] = own[shared]
            new = first == leaf
            np.add.at(links, a[new], copies[b[new]])
            np.add.at(links, b[new], copies[a[new]])
            ends.append((a[new], b[new]))
        a, b = (np.concatenate(x) for x in zip(*ends)) if ends else (np.empty(0, int), np.empty(0, int))
        root = _roots(len(ids), a, b)
        told = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
        return pa.table({"id": ids[told], "links": links[told], "root": ids[root[told]]})

    return compare


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", trees: int = TREES, exact: bool = False
) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id``, ``kept`` for every row of ``vectors``.

    Two vectors of the same label and length are linked when their cosine, in double precision,
    is ``threshold`` or more. ``n_links`` counts a vector's direct partners, ``component_id`` is
    the smallest id that links reach. Vectors that are null, empty, zero, or hold a null or
    non-finite number, and those without a label, link with nothing. Ids are whole numbers, one
    row each. Equal vectors are compared once and counted in full. Other columns are ignored.

    Labels of up to LEAF vectors are compared whole. In larger ones ``trees`` trees may miss a few
    links. With ``exact``, one tree parts no linked pair and finds all, but vectors of many
    dimensions are then hardly ever split, which costs the square of a label's size. As the
    sample is bounded, leaves grow beyond LEAF once there are some millions of vectors.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    usable = F.expr(
        "label is not null and vector is not null and size(vector) > 0"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    )
    # Dividing by the largest component keeps squares of extreme numbers within range.
    scaled = F.expr("transform(vector, x -> x / array_max(transform(vector, y -> abs(y))))")
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    good = rows.where("usable").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = cut_lineage(good.withColumn("group", F.struct(F.col("label").cast("string").alias("label"), F.size("vector").alias("width"))).withColumn("scaled", scaled))

    sizes = {(r["group"]["label"], r["group"]["width"]): r["n"] for r in classes.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") > LEAF).collect()}
    share = min(1.0, SAMPLE / max(1, sum(sizes.values())))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = classes.where(chosen).select("id", "group", "scaled").toPandas().sort_values("id") if sizes else pd.DataFrame({"group": []})
    reach = max(0.0, 2 - 2 * threshold) ** 0.5
    forests: dict[tuple, list[dict]] = {}
    for key, part in sample.groupby(sample["group"].map(tuple)) if len(sample) else []:
        if key in sizes:
            points = np.stack(part["scaled"].to_list())
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            forests[key] = []
            for seed in range(1 if exact else trees):
                tree: dict = {}
                _grow(points, sizes[key], reach, exact, np.random.default_rng(seed), tree, 1)
                forests[key].append(tree)
            # A tree without a split compares everything, so others add nothing.
            forests[key] = next(([t] for t in forests[key] if not t), forests[key])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [(g["label"], g["width"]) for g in batch["group"].to_pylist()]
            leaves: list[list[int]] = [[1]] * len(keys)
            for key in {k for k in keys if k in forests}:
                at = [i for i, k in enumerate(keys) if k == key]
                points = _matrix(batch["scaled"].take(pa.array(at)), key[1])
                found = [_leaves(tree, points) for tree in forests[key]]
                for i, *own in zip(at, *found):
                    leaves[i] = [t << TREE_SHIFT | leaf for t, of_tree in enumerate(own) for leaf in of_tree]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "copies", "group", "scaled")), pa.array(leaves, pa.list_(pa.int64()))], ["id", "copies", "group", "vector", "leaves"])

    kind = classes.schema["group"].dataType.simpleString()
    placed = classes.select("id", "copies", "group", "scaled").mapInArrow(place, f"id long, copies long, `group` {kind}, vector array<double>, leaves array<long>")
    placed = cut_lineage(placed)

    def compared(tree: int) -> DataFrame:
        held = placed.withColumn("leaf", F.explode("leaves")).where(F.shiftright("leaf", TREE_SHIFT) == tree)
        blocks = held.groupBy("group", "leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        dealt = (
            held.join(blocks, ["group", "leaf"])
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("i", F.least("block", "other"))
            .withColumn("j", F.greatest("block", "other"))
        )
        return finished(dealt.drop("blocks", "other").groupBy("group", "leaf", "i", "j").applyInArrow(_compare(threshold), "id long, links long, root long"))

    # One tree at a time, so that the vectors are copied for one tree only.
    found = reduce(DataFrame.unionByName, map(compared, range(max([1, *map(len, forests.values())]))))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (
        classes.select("label", "vector", "id", "copies")
        .join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("label", "vector", F.lit(True).alias("usable"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "id")
    return rows.join(known, ["usable", "label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels, cosine 0.98 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
