"""Per-dataset k-means market groups: ten starts, best cost wins.

Spark ML's KMeans fits one model per call, which would mean one pass per
dataset and start. Instead all starts of a dataset advance together:

* Features are the dataset's usable columns (see ``usable_features``), mean
  imputed and standardized with population std; unused columns are zero, so
  they add nothing to distances.
* Datasets of up to ROWS_IN_TASK listings are learned inside tasks, many at the
  same time. The rows of larger ones stay distributed: each pass is one job that
  sends back only sums per (start, cluster) of all of them.
* Initial centres are k distinct points per start with the smallest seeded
  hash, taken from a hash-thinned pool so no dataset is ranked in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.functions.columns import finite, round_even, unit_hash
from homescope.session import cut_lineage, sized, spread

KEY = "dataset_id"
CANDIDATES = ["price", "area", "rooms", "baths", "year_built", "zone_id", "condition"]


#: Squared shift of standardized centres below which only rounding moves them.
SETTLED = 1e-20
PASSES = 12
ROWS_IN_TASK = 200_000
BLOCK_CELLS = 65_536


def prepared(listings: DataFrame, candidates: Sequence[str] = CANDIDATES) -> tuple[DataFrame, DataFrame]:
    """(rows, scaling): standardized feature rows and per-dataset feature scaling.

    rows: row_id, dataset_id, x (array of standardized values, 0 for unused).
    scaling: dataset_id, feature, pos, mean, std, used. The scaling comes from
    one aggregate: after mean imputation the population variance is the finite
    values' variance times the finite share, so no second pass is needed.
    """
    cands = [c for c in candidates if c in listings.columns]
    stats = listings.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(finite(c)).alias(f"{c}__m") for c in cands],
        *[F.var_pop(finite(c)).alias(f"{c}__v") for c in cands],
        *[F.count(finite(c)).alias(f"{c}__c") for c in cands],
        *[(F.max(finite(c)) > F.min(finite(c))).alias(f"{c}__d") for c in cands],
    )
    scale = stats.select(
        KEY,
        "_n",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.lit(i).alias("pos"),
                        F.col(f"{c}__m").alias("mean"),
                        F.sqrt(F.col(f"{c}__v") * F.col(f"{c}__c") / F.col("_n")).alias("std"),
                        # The rule of usable_features: different values whose sample deviation is over 1e-9.
                        F.coalesce(F.when(F.col(f"{c}__d"), F.sqrt(F.col(f"{c}__v") * F.col(f"{c}__c") / (F.col(f"{c}__c") - 1)) > 1e-9), F.lit(False)).alias("usable"),
                    )
                    for i, c in enumerate(cands)
                ]
            )
        ),
    )
    n_used = F.sum(F.col("usable").cast("int")).over(Window.partitionBy(KEY))
    scale = scale.withColumn("used", F.col("usable") & (n_used >= 2) & (F.col("_n") >= 2))
    scale = sized(scale.drop("usable"))
    wide = scale.groupBy(KEY).agg(
        *[F.max(F.when(F.col("feature") == c, F.col("mean"))).alias(f"{c}__m") for c in cands],
        *[F.max(F.when(F.col("feature") == c, F.col("std"))).alias(f"{c}__s") for c in cands],
        *[F.max(F.when(F.col("feature") == c, F.col("used"))).alias(f"{c}__u") for c in cands],
    ).where(F.greatest(*[F.col(f"{c}__u").cast("int") for c in cands]) == 1)
    x = F.array(
        *[
            F.when(
                F.col(f"{c}__u"),
                (F.coalesce(finite(c), F.col(f"{c}__m")) - F.col(f"{c}__m"))
                / F.when(F.col(f"{c}__s") > 0, F.col(f"{c}__s")).otherwise(F.lit(1.0)),
            ).otherwise(F.lit(0.0))
            for c in cands
        ]
    )
    rows = listings.select("row_id", KEY, *cands).join(wide, KEY).select("row_id", KEY, x.alias("x"))
    return rows, scale


def picked_points(rows: DataFrame, k: int, starts: int, seed: int) -> DataFrame:
    """k distinct points per dataset and start, those with the smallest seeded hash; all points of
    a dataset that has fewer. A smaller ``k`` gives the first of them."""
    points = cut_lineage(rows.groupBy(KEY, "x").agg(F.min("row_id").alias("row_id")))
    # Far more than k points fall under this share, so that only a few are sorted.
    share = points.groupBy(KEY).agg((F.lit(100.0 + 10 * k) / F.count(F.lit(1))).alias("_share"))
    per_start = points.join(sized(share), KEY).select(KEY, "x", "row_id", "_share", F.explode(F.sequence(F.lit(0), F.lit(starts - 1))).alias("start"))
    u = unit_hash(seed, F.concat_ws(":", F.col("start").cast("string"), F.col("row_id").cast("string")))
    w = Window.partitionBy(KEY, "start").orderBy("_u", "row_id")
    picked = per_start.withColumn("_u", u).where("_u < _share").withColumn("cluster", F.row_number().over(w)).where(F.col("cluster") <= k)
    return picked.select(KEY, "start", (F.col("cluster") - 1).alias("cluster"), "x")


def initial_centres(rows: DataFrame, k: int, starts: int, seed: int) -> pd.DataFrame:
    return picked_points(rows, k, starts, seed).toPandas()


def _points(x: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An array column as a matrix, one row per value."""
    flat = x.combine_chunks().flatten() if isinstance(x, pa.ChunkedArray) else x.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(x), -1)


def _start_centres(picked: pa.Table, ks: Sequence[int], starts: int) -> np.ndarray:
    """Centres (k of ``ks`` x start, cluster, feature) of one dataset; absent ones are NaN."""
    x = _points(picked["x"])
    centres = np.full((len(ks), starts, max(ks), x.shape[1]), np.nan)
    centres[:, picked["start"].to_numpy(), picked["cluster"].to_numpy()] = x
    for own, k in zip(centres, ks):
        own[:, k:] = np.nan
    return centres.reshape(-1, *centres.shape[2:])


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set of centres (set, cluster, feature) the nearest cluster of the columns of ``x``, and its
    squared distance."""
    sets, k, dims = centres.shape
    absent = np.isnan(centres).any(axis=2)
    known = np.where(absent[:, :, None], 0.0, centres)
    far = ((-2.0 * known).reshape(-1, dims) @ x).reshape(sets, k, -1)
    far += np.where(absent, np.inf, (known * known).sum(axis=2))[:, :, None]
    np.fmin(far, np.inf, out=far)
    cluster, least = np.zeros((sets, x.shape[1]), "int64"), far[:, 0].copy()
    for j in range(1, k):
        cluster[far[:, j] < least] = j
        np.minimum(least, far[:, j], out=least)
    return cluster, np.maximum(least + (x * x).sum(axis=0), 0.0)


def _cluster_sums(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per set of centres and cluster: the count of its rows, their cost and the sum of each feature."""
    sets, k, dims = centres.shape
    total = np.zeros((sets, k, dims + 2))
    size = max(256, BLOCK_CELLS // (sets * k))
    for i in range(0, len(x), size):
        rows = x[i : i + size]
        cluster, least = _nearest(np.ascontiguousarray(rows.T), centres)
        member = (cluster[:, None] == np.arange(k)[:, None]).astype(float)
        total[:, :, 0] += member.sum(axis=2)
        total[:, :, 1] += (member @ least[:, :, None])[:, :, 0]
        total[:, :, 2:] += (member.reshape(sets * k, -1) @ rows).reshape(sets, k, dims)
    return total


def learn(gather: Callable[[np.ndarray, np.ndarray], np.ndarray], centres: np.ndarray, model: np.ndarray, passes: int = PASSES) -> np.ndarray:
    """The settled centres of each model, numbered from 0. ``model`` names the one that each set of ``centres`` starts.

    ``gather`` gives ``_cluster_sums`` over all rows for some sets of centres and their numbers. After
    ``passes`` the cheapest start of each model stays and moves on until no listing changes cluster.
    """
    cost = np.full(len(centres), np.inf)

    def moved(sets: np.ndarray) -> np.ndarray:
        sums, old = gather(sets, centres[sets]), centres[sets]
        counts = sums[:, :, :1]
        new = np.where(counts > 0, sums[:, :, 2:] / np.maximum(counts, 1), old)
        centres[sets], cost[sets] = new, sums[:, :, 1].sum(axis=1)
        return sets[np.nansum((new - old) ** 2, axis=2).max(axis=1) > SETTLED]

    moving = np.arange(len(centres))
    for _ in range(passes):
        if len(moving):
            moving = moved(moving)
    # Starts that end in the same clusters differ by rounding only; the first of them stays.
    least = np.full(model.max() + 1, np.inf)
    np.minimum.at(least, model, cost)
    near = np.flatnonzero(~(cost > least[model] * (1 + 1e-9)))
    best = near[np.unique(model[near], return_index=True)[1]]
    moving = best
    while len(moving):
        moving = moved(moving)
    return centres[best]


def fit_in_tasks(rows: DataFrame, picked: DataFrame, ks: Sequence[int], starts: int) -> dict:
    """Centres (k, cluster, feature) by dataset, each learned in the task that holds its rows."""

    def fit_one(own: pa.Table, first: pa.Table) -> pa.Table:
        x = _points(own["x"])
        found = learn(lambda _, centres: _cluster_sums(x, centres), _start_centres(first, ks, starts), np.repeat(np.arange(len(ks)), starts))
        return pa.table({KEY: own[KEY][:1].cast(pa.int64()), "centres": [found.tobytes()]})

    # Learning takes long for few bytes: with their number given, Spark leaves these tasks apart.
    tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
    left, right = (side.repartition(tasks, KEY).groupBy(KEY) for side in (rows.select(KEY, "x"), picked))
    found = left.cogroup(right).applyInArrow(fit_one, f"{KEY} bigint, centres binary").collect()
    return {r[KEY]: np.frombuffer(r["centres"]).reshape(len(ks), max(ks), -1) for r in found}


def fit_by_jobs(rows: DataFrame, picked: DataFrame, ks: Sequence[int], starts: int) -> dict:
    """Like ``fit_in_tasks`` for datasets whose rows stay distributed: one job moves all their centres."""
    first = picked.toArrow()
    datasets = np.unique(first[KEY].to_numpy())
    if not len(datasets):
        return {}
    centres = np.concatenate([_start_centres(first.filter(pc.equal(first[KEY], int(d))), ks, starts) for d in datasets])
    dataset = np.repeat(datasets, len(ks) * starts)
    context = rows.sparkSession.sparkContext

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, x = batch[KEY].to_numpy(), _points(batch["x"])
            own = np.unique(keys)
            yield pa.RecordBatch.from_pydict({KEY: pa.array(own, pa.int64()), "block": [x[keys == d].tobytes() for d in own]})

    blocks = rows.select(KEY, "x").repartition(context.defaultParallelism).mapInArrow(packed, f"{KEY} bigint, block binary").persist()

    def gather(sets: np.ndarray, moving: np.ndarray) -> np.ndarray:
        shape = (*moving.shape[:2], moving.shape[2] + 2)
        shared = context.broadcast((dataset[sets], moving))

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            owner, own = shared.value
            total = np.zeros(shape)
            for batch in batches:
                for d, block in zip(batch[KEY].to_pylist(), batch["block"]):
                    mine = owner == d
                    if mine.any():
                        total[mine] += _cluster_sums(np.frombuffer(block.as_py()).reshape(-1, own.shape[2]), own[mine])
            yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

        total = sum(np.frombuffer(r[0]) for r in blocks.mapInArrow(summed, "sums binary").collect())
        shared.destroy()
        return total.reshape(shape)

    found = learn(gather, centres, np.repeat(np.arange(len(datasets) * len(ks)), starts))
    blocks.unpersist()
    return dict(zip(datasets.tolist(), found.reshape(len(datasets), len(ks), *found.shape[1:])))


def fit(rows: DataFrame, ks: Sequence[int] = (4,), starts: int = 10, seed: int = 42, rows_in_task: int = ROWS_IN_TASK) -> dict:
    """Centres (k, cluster, feature) by dataset for every number of clusters in ``ks``; absent ones are NaN."""
    picked = sized(picked_points(rows, max(ks), starts, seed))
    sizes = sized(rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n")))
    small, large = (sizes.where(which).select(KEY) for which in (F.col("_n") <= rows_in_task, F.col("_n") > rows_in_task))
    found = fit_in_tasks(rows.join(small, KEY), picked.join(small, KEY), ks, starts)
    return found | fit_by_jobs(rows.join(large, KEY), picked.join(large, KEY), ks, starts)


def assign(rows: DataFrame, best: dict) -> DataFrame:
    """``rows`` with ``clusters``, the nearest final centre for each number of clusters."""
    shared = rows.sparkSession.sparkContext.broadcast(best)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            keys, x = batch[KEY].to_numpy(), _points(batch["x"])
            order = np.argsort(keys, kind="stable")
            own, start = np.unique(keys[order], return_index=True)
            found = np.zeros((len(keys), len(next(iter(model.values())))), "int32")
            for d, members in zip(own.tolist(), np.split(order, start[1:])):
                found[members] = _nearest(np.ascontiguousarray(x[members].T), model[d])[0].T
            clusters = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, found.shape[1], dtype="int32")), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch["row_id"], batch[KEY].cast(pa.int64()), batch["x"], clusters], ["row_id", KEY, "x", "clusters"])

    return rows.select("row_id", KEY, "x").mapInArrow(label, f"row_id bigint, {KEY} bigint, x array<double>, clusters array<int>")


def cluster_model(listings: DataFrame, k: int = 4, starts: int = 10, seed: int = 42, rows_in_task: int = ROWS_IN_TASK):
    """(assignments, centres long table, scaling) for every dataset with 2+ usable features."""
    rows, scale = prepared(listings)
    rows = cut_lineage(spread(rows))
    best = fit(rows, (k,), starts, seed, rows_in_task)
    labels = cut_lineage(assign(rows, best).select("row_id", KEY, F.col("clusters")[0].alias("cluster")))
    spark = listings.sparkSession
    recs = [
        (ds, j, i, float(c[j, i]))
        for ds, (c,) in best.items()
        for j in range(c.shape[0])
        if not np.isnan(c[j]).any()
        for i in range(c.shape[1])
    ]
    centres = spark.createDataFrame(recs, f"{KEY} bigint, cluster int, pos int, centre double")
    return labels, centres, scale


def first_features(scale: DataFrame, n: int = 5) -> DataFrame:
    """Per dataset, its first ``n`` clustering features in candidate order."""
    used = scale.where("used")
    w = Window.partitionBy(KEY).orderBy("pos")
    return used.withColumn("_i", F.row_number().over(w)).where(F.col("_i") <= n).drop("_i")


def cluster_assign(listings: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    labels, _, _ = cluster_model(listings, k, seed=seed)
    return labels.select("row_id", "cluster")


def cluster_profile(listings: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    labels, _, scale = cluster_model(listings, k, seed=seed)
    return profile_from(listings, labels, scale)


def profile_from(listings: DataFrame, labels: DataFrame, scale: DataFrame) -> DataFrame:
    """Size and raw-value statistics of the first five features per cluster."""
    feats = first_features(scale).select(KEY, "feature", "pos")
    cands = [c for c in CANDIDATES if c in listings.columns]
    raw = listings.select("row_id", *[finite(c).alias(c) for c in cands]).join(labels, "row_id")
    long = raw.select(
        KEY, "cluster", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in cands])).alias("_s")
    ).select(KEY, "cluster", "_s.feature", "_s.v").join(feats, [KEY, "feature"], "left_semi")
    sizes = labels.groupBy(KEY, "cluster").agg(F.count(F.lit(1)).alias("size"))
    stats = long.groupBy(KEY, "cluster", "feature").agg(F.avg("v").alias("_m"), F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    return stats.join(sizes, [KEY, "cluster"]).select(
        F.col(KEY).cast("bigint"),
        "cluster",
        "feature",
        F.col("size").cast("bigint"),
        F.coalesce(round_even("_m", 2), F.lit(0.0)).alias("mean"),
        F.coalesce(round_even("_lo", 2), F.lit(0.0)).alias("min"),
        F.coalesce(round_even("_hi", 2), F.lit(0.0)).alias("max"),
    )


def cluster_centroids(listings: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    _, centres, scale = cluster_model(listings, k, seed=seed)
    return centroids_from(centres, scale)


def centroids_from(centres: DataFrame, scale: DataFrame) -> DataFrame:
    """Centres in original units for the first five features."""
    feats = first_features(scale)
    std = F.when(F.col("std") > 0, F.col("std")).otherwise(F.lit(1.0))
    return centres.join(feats, [KEY, "pos"]).select(
        F.col(KEY).cast("bigint"),
        "cluster",
        "feature",
        round_even(F.col("centre") * std + F.col("mean"), 2).alias("centre"),
    )


def separation_of(x: np.ndarray, cluster: np.ndarray, n: np.ndarray, mean: np.ndarray, square: np.ndarray) -> np.ndarray:
    """How much nearer a row is to its own cluster's other rows than to the nearest other cluster's, from -1 to 1.

    Distances are means of squares. The clusters' sizes ``n``, ``mean`` and mean squared lengths ``square``
    give the mean distance to all rows of a cluster without any pairs.
    """
    far = np.maximum((x * x).sum(axis=1)[:, None] - 2 * x @ mean.T + square, 0.0)
    far[:, n == 0] = np.inf
    rows = np.arange(len(x))
    own = n[cluster]
    a = far[rows, cluster] * own / np.maximum(own - 1, 1)
    far[rows, cluster] = np.inf
    b = far.min(axis=1)
    most = np.maximum(a, b)
    good = (own > 1) & (most > 0) & np.isfinite(most)
    return np.where(good, b - a, 0.0) / np.where(good, most, 1.0)


def _by_dataset(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each dataset of an ``assign`` batch with its points and their clusters, one column for each k."""
    keys, x, clusters = batch[KEY].to_numpy(), _points(batch["x"]), _points(batch["clusters"])
    order = np.argsort(keys, kind="stable")
    own, start = np.unique(keys[order], return_index=True)
    for d, members in zip(own.tolist(), np.split(order, start[1:])):
        yield d, x[members], clusters[members]


def cluster_moments(assigned: DataFrame, ks: Sequence[int]) -> dict:
    """By dataset, for each k and cluster: its size, its mean squared length and its mean."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict = {}
        for batch in batches:
            for d, x, clusters in _by_dataset(batch):
                values = np.column_stack([np.ones(len(x)), (x * x).sum(axis=1), x])
                member = (clusters.T[:, None] == np.arange(max(ks))[:, None]).astype(float)
                total[d] = total.get(d, 0.0) + member @ values
        yield pa.RecordBatch.from_pydict({KEY: pa.array(list(total), pa.int64()), "sums": pa.array([t.tobytes() for t in total.values()], pa.binary())})

    found: dict = {}
    for r in assigned.mapInArrow(summed, f"{KEY} bigint, sums binary").toLocalIterator():
        found[r[KEY]] = found.get(r[KEY], 0.0) + np.frombuffer(r["sums"]).reshape(len(ks), max(ks), -1)
    return {d: np.concatenate([t[:, :, :1], t[:, :, 1:] / np.maximum(t[:, :, :1], 1)], axis=2) for d, t in found.items()}


def cluster_quality(listings: DataFrame, ks: Sequence[int] = range(2, 7), starts: int = 10, seed: int = 42) -> DataFrame:
    """Cost and separation of each dataset's clusters for every number of clusters ``k`` in ``ks``.

    Datasets appear with each k up to their number of distinct points; ``best`` marks the one with the
    highest separation, the smallest of equal ones.
    """
    ks = [int(k) for k in ks]
    rows, scale = prepared(listings)
    rows = cut_lineage(spread(rows))
    facts = scale.where("used").groupBy(KEY).agg(F.count("*").cast("int").alias("n_features"))
    points = rows.select(KEY, "x").distinct().groupBy(KEY).agg(F.count("*").alias("points"))
    assigned = cut_lineage(assign(rows, fit(rows, ks, starts, seed)))
    shared = rows.sparkSession.sparkContext.broadcast(cluster_moments(assigned, ks))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for d, x, clusters in _by_dataset(batch):
                for k, cluster, group in zip(ks, clusters.T, shared.value[d]):
                    n, square, mean = group[:, 0], group[:, 1], group[:, 2:]
                    gap = x - mean[cluster]
                    found.append((d, k, len(x), float((gap * gap).sum()), float(separation_of(x, cluster, n, mean, square).sum())))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64()))], [KEY, "k", "n", "cost", "separation"])

    measured = assigned.mapInArrow(measure, f"{KEY} bigint, k int, n bigint, cost double, separation double").groupBy(KEY, "k").agg(
        F.sum("n").alias("n"), F.sum("cost").alias("cost"), (F.sum("separation") / F.sum("n")).alias("separation")
    )
    explained = F.greatest(F.lit(0.0), 1 - F.col("cost") / (F.col("n") * F.col("n_features")))
    by_separation = Window.partitionBy(KEY).orderBy(F.desc("separation"), "k")
    return measured.join(points, KEY).where("k <= points").join(facts, KEY).select(
        F.col(KEY).cast("bigint"), "k", "n", "n_features", "cost", explained.alias("explained"), "separation", (F.row_number().over(by_separation) == 1).alias("best")
    )
