"""Isolation-forest price anomalies, one forest per dataset (Liu, Ting and Zhou, 2008).

Spark ML has no isolation forest, so it is built from DataFrame steps:

1. **Sample.** Each tree grows on psi = min(256, n) rows. Rather than copying
   the table once per tree, one seeded hash sample of S = min(n, trees x psi)
   rows is drawn per dataset: rows whose hash falls under about 3 S / n form a
   pool, and the S smallest hashes of the pool are kept (a window over at most
   a few times S rows per dataset, whatever the dataset's size). Sample rank r
   goes to every tree t with (r - t psi) mod S < psi, so each tree sees psi
   distinct rows, and disjoint ones when the dataset is large.
2. **Fit.** ``groupBy(dataset).applyInArrow`` grows all trees of a dataset level by level
   with NumPy: a random feature, a uniform split point between its bounds in the
   node, to depth ceil(log2 psi).
3. **Score.** Each dataset's rows are dealt into parts of bounded size and cogrouped with
   their own forest only, so a task never holds more than one forest and one part.
4. **Threshold.** score = raw score minus the dataset's exact 5th percentile
   of raw scores; flagged when negative.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.functions.columns import finite, round_even, unit_hash
from homescope.functions.quantiles import exact_quantiles
from homescope.operators.market import with_price_deviation
from homescope.session import cut_lineage, sized

KEY = "dataset_id"
FEATURES = ["price", "area", "rooms", "baths", "year_built"]
EULER_GAMMA = 0.5772156649
ROWS_IN_PART = 50_000
BLOCK_ROWS = 8_192


def average_path(m):
    """Expected path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype="float64")
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def imputed(listings: DataFrame, features: Sequence[str]) -> DataFrame:
    """row_id, dataset_id and the features with non-finite values set to the dataset mean."""
    means = sized(listings.groupBy(KEY).agg(*[F.avg(finite(c)).alias(f"{c}__m") for c in features]))
    return listings.select("row_id", KEY, *features).join(means, KEY).select(
        "row_id", KEY, *[F.coalesce(finite(c), F.col(f"{c}__m"), F.lit(0.0)).alias(c) for c in features]
    )


def dealt_sample(rows: DataFrame, trees: int, max_samples: int, seed: int) -> DataFrame:
    """Each dataset's hash sample with ``rank``, its ``size`` and ``psi``, the number of rows per tree."""
    sizes = rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("psi", F.least(F.col("_n"), F.lit(max_samples)))
    sizes = sized(sizes.withColumn("size", F.least(F.col("_n"), F.col("psi") * trees)))
    u = unit_hash(seed, "row_id")
    pool = rows.join(sizes, KEY).withColumn("_u", u).where(F.col("_u") < F.col("size") * 3.0 / F.col("_n"))
    # Growing takes long for few bytes: with their number given, Spark leaves these tasks apart.
    pool = pool.repartition(tasks(rows), KEY)
    ranked = pool.withColumn("rank", F.row_number().over(Window.partitionBy(KEY).orderBy("_u", "row_id")) - 1)
    return ranked.where(F.col("rank") < F.col("size")).drop("_u", "_n")


def tasks(rows: DataFrame) -> int:
    return 4 * rows.sparkSession.sparkContext.defaultParallelism


def _grow(x: np.ndarray, tree: np.ndarray, rngs: Sequence[np.random.Generator], depth: int):
    """Grow all trees of a dataset at once, one level at a time; row i of ``x`` belongs to ``tree[i]``.

    At each level every open node gets a feature drawn uniformly among those not constant in it and
    a split point drawn uniformly between their bounds. A node becomes a leaf at ``depth``, with one
    row, or when all its features are constant; its path length is its depth + c(rows in it).

    Trees are complete: node i has the children 2i + 1 and 2i + 2, and all nodes below a leaf have its
    path length. Returns feature and threshold of the inner nodes, and the path lengths at ``depth``.
    """
    n_trees, inner = len(rngs), 2**depth - 1
    width = 2 * inner + 1
    feature = np.zeros((n_trees, width), np.int8)
    threshold = np.zeros((n_trees, width))
    length = np.full((n_trees, width), np.nan)
    at = tree * width
    for level in range(depth + 1):
        if len(at):
            order = np.argsort(at, kind="stable")
            x, at = x[order], at[order]
            start = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
            node, counts = at[start], np.diff(np.r_[start, len(at)])
            lo, hi = np.minimum.reduceat(x, start, axis=0), np.maximum.reduceat(x, start, axis=0)
            varying = hi > lo
            n_vary = varying.sum(axis=1)
            splits = (counts > 1) & (n_vary > 0) & (level < depth)
            length.flat[node[~splits]] = level + average_path(counts[~splits])
        if level == depth:
            break
        if len(at):
            opened = np.bincount(node // width, minlength=n_trees)
            drawn = [rngs[t].random((2, opened[t])) for t in np.flatnonzero(opened)]
            which, where = np.concatenate(drawn, axis=1)
            pick = np.minimum((which * n_vary).astype("int64"), np.maximum(n_vary - 1, 0))
            f = np.argmax(np.cumsum(varying, axis=1) > pick[:, None], axis=1)
            k = np.arange(len(node))
            t = lo[k, f] + where * (hi[k, f] - lo[k, f])
            feature.flat[node[splits]], threshold.flat[node[splits]] = f[splits], t[splits]
            own = np.repeat(k, counts)
            stays = splits[own]
            own, x, at = own[stays], x[stays], at[stays]
            base = at - at % width
            at = base + 2 * (at - base) + np.where(x[np.arange(len(x)), f[own]] < t[own], 1, 2)
        above = length[:, 2**level - 1 : 2 ** (level + 1) - 1]
        length[:, 2 ** (level + 1) - 1 : 2 ** (level + 2) - 1] = np.repeat(above, 2, axis=1)
    # A side without sample rows, left by rounding, ends where it begins.
    return feature[:, :inner], threshold[:, :inner], np.where(np.isnan(length[:, inner:]), depth, length[:, inner:])


def fit_trees(sample: DataFrame, features: Sequence[str], trees: int, seed: int) -> DataFrame:
    """One row per dataset with its forest: ``psi`` and the arrays of ``_grow`` as bytes."""
    features = list(features)

    def grow(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row_id")
        dataset, psi, size = (rows[c][0].as_py() for c in (KEY, "psi", "size"))
        rank = rows["rank"].to_numpy()
        x = np.stack([rows[c].to_numpy() for c in features], axis=1)
        tree, row = np.nonzero((rank - np.arange(trees)[:, None] * psi) % size < psi)
        rngs = [np.random.default_rng([seed, dataset, t]) for t in range(trees)]
        grown = _grow(x[row], tree, rngs, max(1, math.ceil(math.log2(max(psi, 2)))))
        arrays = {name: [a.tobytes()] for name, a in zip(("feature", "threshold", "length"), grown)}
        return pa.table({KEY: pa.array([dataset], pa.int64()), "psi": pa.array([psi], pa.int64())} | arrays)

    schema = f"{KEY} bigint, psi bigint, feature binary, threshold binary, length binary"
    return sample.select(F.col(KEY).cast("bigint").alias(KEY), "psi", "size", "rank", "row_id", *features).groupBy(KEY).applyInArrow(grow, schema)


def path_lengths(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Mean path length of each row of ``x`` over all trees."""
    n_trees, inner = feature.shape
    feature = feature.astype("int64")
    out = np.zeros(len(x))
    for i in range(0, len(x), BLOCK_ROWS):
        cells, total = x[i : i + BLOCK_ROWS].ravel(), out[i : i + BLOCK_ROWS]
        row = np.arange(len(total)) * x.shape[1]
        cell, node = np.empty_like(row), np.empty_like(row)
        value, bound = np.empty(len(total)), np.empty(len(total))
        for f, t, h in zip(feature, threshold, length):
            node[:] = 0
            for _ in range(inner.bit_length()):
                # Arrays in place and without bounds checks take half the time.
                f.take(node, out=cell, mode="wrap")
                cell += row
                cells.take(cell, out=value, mode="wrap")
                t.take(node, out=bound, mode="wrap")
                node += node
                node += 1
                node += value >= bound
            total += h.take(node - inner)
    return out / n_trees


def score_rows(rows: DataFrame, forests: DataFrame, features: Sequence[str], trees: int) -> DataFrame:
    """row_id, dataset_id and raw = -2^(-mean path / c(psi)) for every row.

    A dataset's rows are scored in parts of about ROWS_IN_PART, each next to a copy of its forest.
    """
    features = list(features)

    def score(part: pa.Table, forest: pa.Table) -> pa.Table:
        found = {name: np.frombuffer(forest[name][0].as_py(), kind) for name, kind in (("feature", np.int8), ("threshold", float), ("length", float))}
        x = np.stack([part[c].to_numpy() for c in features], axis=1)
        lengths = path_lengths(x, *(a.reshape(trees, -1) for a in found.values()))
        c = float(average_path([forest["psi"][0].as_py()])[0]) or 1.0
        return pa.table({"row_id": part["row_id"], KEY: part[KEY], "raw": -np.power(2.0, -lengths / c)})

    parts = sized(rows.groupBy(KEY).agg(F.ceil(F.count(F.lit(1)) / ROWS_IN_PART).alias("_parts")))
    part = F.pmod(F.xxhash64("row_id"), F.col("_parts")).alias("_part")
    dealt = rows.join(parts, KEY).select("row_id", F.col(KEY).cast("bigint").alias(KEY), part, *features)
    copies = forests.join(parts, KEY).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1))).drop("_parts")
    left, right = (side.repartition(tasks(rows), KEY, "_part").groupBy(KEY, "_part") for side in (dealt, copies))
    return left.cogroup(right).applyInArrow(score, f"row_id bigint, {KEY} bigint, raw double")


def anomaly_scores(
    listings: DataFrame,
    features: Sequence[str] = FEATURES,
    contamination: float = 0.05,
    trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
) -> DataFrame:
    """row_id, dataset_id, score and flagged for every listing."""
    feats = [c for c in features if c in listings.columns]
    rows = imputed(listings, feats)
    forests = fit_trees(dealt_sample(rows, trees, max_samples, seed), feats, trees, seed)
    # Scoring walks 100 trees per row; keep the result rather than redo it for the percentile.
    raw = cut_lineage(score_rows(rows, forests, feats, trees))
    cut = exact_quantiles(raw, [KEY], "raw", [contamination], ["_cut"])
    scored = raw.join(cut, KEY, "left").select(
        "row_id", KEY, (F.col("raw") - F.col("_cut")).alias("score"), (F.col("raw") < F.col("_cut")).alias("flagged")
    )
    return cut_lineage(scored)


def price_anomaly_scores(listings: DataFrame, **kw) -> DataFrame:
    return anomaly_scores(listings, **kw).select("row_id", "score", "flagged")


def classified(listings: DataFrame, scores: DataFrame) -> DataFrame:
    """Listings with score, flag, z, pct and kind (bargain, overpriced or normal)."""
    dev = with_price_deviation(listings.select("row_id", KEY, "price", "area", "rooms"))
    joined = dev.join(scores.select("row_id", "score", "flagged"), "row_id")
    kind = (
        F.when(F.col("flagged") & (F.col("z") < -0.5), "bargain")
        .when(F.col("flagged") & (F.col("z") > 0.5), "overpriced")
        .otherwise("normal")
    )
    return joined.withColumn("kind", kind)


def price_anomalies(listings: DataFrame, scores: DataFrame) -> DataFrame:
    rows = classified(listings, scores).where(F.col("kind") != "normal")
    return rows.select(
        "row_id",
        "kind",
        round_even(F.coalesce(finite("price"), F.lit(0.0)), 2).alias("price"),
        round_even(F.coalesce(finite("area"), F.lit(0.0)), 2).alias("area"),
        F.coalesce(F.col("rooms"), F.lit(0)).cast("bigint").alias("rooms"),
        round_even("score", 4).alias("score"),
        F.abs("pct").alias("abs_pct"),
    )


KINDS = ("bargain", "overpriced", "normal")


def anomaly_summary(listings: DataFrame, scores: DataFrame) -> DataFrame:
    rows = classified(listings, scores)
    per = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col("kind") == k).alias(k) for k in KINDS]
    )
    long = per.select(
        KEY, "_n", F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("n")) for k in KINDS]))
    )
    return long.select(
        F.col(KEY).cast("bigint"),
        "kind",
        F.col("n").cast("bigint"),
        round_even(F.col("n") * 100.0 / F.col("_n"), 1).alias("pct"),
    )


def top_anomalies(listings: DataFrame, scores: DataFrame, k: int = 10) -> DataFrame:
    """Per dataset and kind, the ``k`` lowest rounded scores (ties by row_id).

    ``row_number() <= k`` is planned as a group limit: each task keeps its own
    best ``k`` per group before the shuffle.
    """
    rows = classified(listings, scores).where(F.col("kind") != "normal").withColumn("_s", round_even("score", 4))
    w = Window.partitionBy(KEY, "kind").orderBy("_s", "row_id")
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col(KEY).cast("bigint"), "kind", F.col("rank").cast("int"), "row_id", F.col("_s").alias("score"))
    )
