"""Exact grouped quantiles without sending a whole group to one task.

Spark's exact ``percentile`` aggregate merges every distinct value of a group
into a single buffer, so one large group (a national feed holding a third of
all listings, say) becomes one task holding all its values. This module finds
the same order statistics in bounded pieces:

1. One partial/final aggregate per group: the row count and ``B - 1`` cut points
   from ``percentile_approx`` (a fixed-size sketch, merged map-side).
2. Every value is tagged with its sub-bucket: the number of cuts below it, and
   whether it equals the next cut. Values equal to a cut form their own
   sub-bucket, so a value repeated millions of times never needs sorting.
3. Sub-bucket counts (at most ``2B`` rows per group) give each sub-bucket's
   first rank with a small window.
4. Only sub-buckets holding a wanted rank and more than one distinct value are
   ranked, each in its own task; their size is about ``n / B`` by the sketch's
   guarantee.

The result equals linear interpolation between order statistics at position
``p * (n - 1)`` (NumPy's default and Spark's ``percentile``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


ROWS_PER_BUCKET = 1_000_000


def bucket_count(df: DataFrame, keys: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Sub-buckets per group so the largest group's pieces hold about ``rows_per_bucket`` rows.

    Runs one small aggregate (the largest group size). Each row carries the
    group's cut points through a join, so small tables get few cuts and large
    ones up to 1024.
    """
    keys = list(keys)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")) if keys else df.select(F.lit(1).alias("_k")).groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    largest = sizes.agg(F.max("_n")).first()[0] or 0
    return int(min(1024, max(8, -(-largest // rows_per_bucket))))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    *,
    long: bool = False,
    buckets: int | None = None,
    accuracy: int | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``.

    Rows whose value or any key is null are ignored; callers pass finite values.
    Returns one row per group with one column per probability (named by
    ``names``), or with ``long=True`` one row per group and probability with
    columns ``keys..., qi (int, from 0), p, q``. Groups with no value give no row.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    if names is None:
        names = [f"q{i}" for i in range(len(probs))]
    cond = F.col(value).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).where(cond)
    if buckets is None:
        buckets = bucket_count(v, keys)
    if accuracy is None:
        accuracy = max(1000, 20 * buckets)

    cut_probs = [i / buckets for i in range(1, buckets)]
    stats = v.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", cut_probs, accuracy).alias("_cuts"),
    )

    below = F.size(F.filter("_cuts", lambda c: c < F.col("_v")))
    upper = F.try_element_at("_cuts", below + 1)
    tagged = v.join(stats.select(*keys, "_cuts"), keys).select(
        *keys,
        "_v",
        (below * 2 + F.when(upper == F.col("_v"), 1).otherwise(0)).alias("_s"),
    )

    bucket_stats = tagged.groupBy(*keys, "_s").agg(
        F.count("_v").alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    w = Window.partitionBy(*keys).orderBy("_s").rowsBetween(Window.unboundedPreceding, 0)
    bucket_stats = bucket_stats.withColumn("_start", F.sum("_c").over(w) - F.col("_c"))

    wanted = F.array(
        *[F.struct(F.lit(i).alias("qi"), F.lit(p).alias("p")) for i, p in enumerate(probs)]
    )
    targets = (
        stats.select(*keys, "_n", F.explode(wanted).alias("_t"))
        .select(*keys, "_n", "_t.qi", "_t.p")
        .withColumn("_pos", F.col("p") * (F.col("_n") - 1))
        .withColumn("_k0", F.floor("_pos"))
        .withColumn("_k1", F.least(F.col("_k0") + 1, F.col("_n") - 1))
        .withColumn("_frac", F.col("_pos") - F.col("_k0"))
    )
    ranks = targets.select(
        *keys, "qi", F.explode(F.array(F.col("_k0"), F.col("_k1"))).alias("_r")
    ).distinct()

    located = ranks.join(bucket_stats, keys).where(
        (F.col("_r") >= F.col("_start")) & (F.col("_r") < F.col("_start") + F.col("_c"))
    )
    constant = located.where(F.col("_lo") == F.col("_hi")).select(
        *keys, "qi", "_r", F.col("_lo").alias("_val")
    )
    varying = located.where(F.col("_lo") != F.col("_hi")).select(
        *keys, "qi", "_r", "_s", (F.col("_r") - F.col("_start")).alias("_lr")
    )
    needed = varying.select(*keys, "_s").distinct()
    ranked = (
        tagged.join(needed, keys + ["_s"], "left_semi")
        .withColumn(
            "_lr",
            F.row_number().over(Window.partitionBy(*keys, "_s").orderBy("_v")) - 1,
        )
    )
    picked = varying.join(ranked, keys + ["_s", "_lr"]).select(
        *keys, "qi", "_r", F.col("_v").alias("_val")
    )
    at_rank = constant.unionByName(picked)

    out = (
        targets.alias("t")
        .join(
            at_rank.withColumnRenamed("_r", "_k0").withColumnRenamed("_val", "_v0"),
            keys + ["qi", "_k0"],
        )
        .join(
            at_rank.withColumnRenamed("_r", "_k1").withColumnRenamed("_val", "_v1"),
            keys + ["qi", "_k1"],
        )
        .select(
            *keys,
            "qi",
            "p",
            (F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))).alias("q"),
        )
    )
    if long:
        return out
    return out.groupBy(*keys).agg(
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(n) for i, n in enumerate(names)]
    )
