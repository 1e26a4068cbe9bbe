"""Table and column profiling of listings, per uploaded dataset.

Every job here is one or two partial/final aggregates grouped by
``dataset_id``: each task pre-aggregates its own rows before the shuffle, so a
dataset holding a third of all rows costs one partial row per task, never one
task holding the dataset. Exact distinct counts unpivot the columns into
``(dataset_id, column, value)`` and group on the values, which spreads a hot
dataset over many tasks by value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homescope.functions.columns import finite, fixed0, is_finite, pearson, round_even
from homescope.functions.quantiles import exact_quantiles
from homescope.schema import LISTING_DATA_COLUMNS, NUMERIC_CANDIDATES
from homescope.session import sized

KEY = "dataset_id"


def data_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    cols = list(columns) if columns is not None else LISTING_DATA_COLUMNS
    return [c for c in cols if c in df.columns]


def _type_name(df: DataFrame, c: str) -> str:
    return df.schema[c].dataType.simpleString()


def missing(df: DataFrame, c: str):
    """Null, or NaN for floating columns."""
    t = df.schema[c].dataType
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def table_summary(listings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per dataset: rows, columns, null cells, duplicate rows and the null share.

    One shuffle: rows are grouped by their whole content, so each distinct row
    becomes one group whose size gives both the row count and the duplicates;
    null cells are the same for every copy of a row.
    """
    cols = data_columns(listings, columns)
    nulls_in_row = sum((missing(listings, c).cast("int") for c in cols), F.lit(0))
    content = listings.select(KEY, *cols, nulls_in_row.alias("_nulls"))
    groups = content.groupBy(KEY, *cols).agg(F.count(F.lit(1)).alias("_c"), F.first("_nulls").alias("_nulls"))
    per = groups.groupBy(KEY).agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.col("_c") * F.col("_nulls")).alias("null_cells"),
    )
    n = len(cols)
    return per.select(
        F.col(KEY).cast("bigint"),
        F.col("n_rows").cast("bigint"),
        F.lit(n).cast("int").alias("n_columns"),
        F.col("null_cells").cast("bigint"),
        (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("duplicate_rows"),
        round_even(F.col("null_cells") * 100.0 / (F.col("n_rows") * n), 2).alias("null_pct"),
    )


def _unpivot_values(listings: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(dataset_id, column, num, txt)``: one row per present cell, typed.

    Numeric and boolean cells keep their value in ``num`` (so 1 and 1.0 are
    compared as numbers, -0.0 equals 0.0); text cells keep exact text in ``txt``.
    Null and NaN cells are dropped.
    """
    structs = []
    for c in cols:
        t = listings.schema[c].dataType
        if isinstance(t, T.StringType):
            num, txt = F.lit(None).cast("double"), F.col(c)
        elif isinstance(t, T.BooleanType):
            num, txt = F.col(c).cast("int").cast("double"), F.lit(None).cast("string")
        else:
            num, txt = F.col(c).cast("double"), F.lit(None).cast("string")
        present = ~missing(listings, c)
        structs.append(
            F.when(present, F.struct(F.lit(c).alias("column"), num.alias("num"), txt.alias("txt")))
        )
    exploded = listings.select(KEY, F.explode(F.array_compact(F.array(*structs))).alias("_s"))
    return exploded.select(KEY, "_s.column", "_s.num", "_s.txt")


def distinct_counts(listings: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact distinct non-null, non-NaN values per dataset and column."""
    cells = _unpivot_values(listings, cols)
    return (
        cells.groupBy(KEY, "column", "num", "txt")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy(KEY, "column")
        .agg(F.count(F.lit(1)).alias("distinct"))
    )


def column_profile(listings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per dataset and data column: type, nulls, distinct values and numeric statistics."""
    cols = data_columns(listings, columns)
    aggs = []
    for c in cols:
        t = listings.schema[c].dataType
        aggs.append(F.sum(missing(listings, c).cast("bigint")).alias(f"{c}__nulls"))
        if isinstance(t, (T.NumericType, T.BooleanType)):
            v = F.when(~missing(listings, c), F.col(c).cast("double"))
            aggs += [
                F.min(v).alias(f"{c}__min"),
                F.max(v).alias(f"{c}__max"),
                F.avg(v).alias(f"{c}__mean"),
                F.stddev_samp(v).alias(f"{c}__std"),
            ]
    stats = listings.groupBy(KEY).agg(*aggs)
    rows = []
    for c in cols:
        t = listings.schema[c].dataType
        numeric = isinstance(t, (T.NumericType, T.BooleanType))

        def stat(name, c=c, numeric=numeric):
            if not numeric:
                return F.lit(None).cast("double")
            return F.when(is_finite(F.col(f"{c}__{name}")), F.col(f"{c}__{name}"))

        rows.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(_type_name(listings, c)).alias("type"),
                F.col(f"{c}__nulls").alias("nulls"),
                stat("min").alias("min"),
                stat("max").alias("max"),
                stat("mean").alias("mean"),
                stat("std").alias("std"),
            )
        )
    long = stats.select(KEY, F.inline(F.array(*rows)))
    distinct = distinct_counts(listings, cols)
    return long.join(distinct, [KEY, "column"], "left").select(
        F.col(KEY).cast("bigint"),
        "column",
        "type",
        F.col("nulls").cast("bigint"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        "min",
        "max",
        "mean",
        "std",
    )


def column_completeness(listings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per dataset and data column: null (or NaN) cells and filled cells."""
    cols = data_columns(listings, columns)
    stats = listings.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(missing(listings, c).cast("bigint")).alias(c) for c in cols],
    )
    long = stats.select(
        KEY,
        "_n",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in cols])),
    )
    return long.select(
        F.col(KEY).cast("bigint"),
        "column",
        F.col("nulls").cast("bigint"),
        (F.col("_n") - F.col("nulls")).cast("bigint").alias("filled"),
    )


def value_counts(listings: DataFrame, column: str = "category") -> DataFrame:
    """Per dataset, the frequency of each exact non-null value of ``column``."""
    return (
        listings.where(F.col(column).isNotNull())
        .groupBy(KEY, F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col(KEY).cast("bigint"), "value", F.col("count").cast("bigint"))
    )


def histogram(
    df: DataFrame, keys: Sequence[str], value: str, bins: int = 10, keep_empty: bool = True
) -> DataFrame:
    """Equal-width histogram of finite values per group of ``keys``.

    Bins run from the group's minimum to its maximum (widened by 0.5 each way when
    they are equal); bin ``b`` holds ``lower <= v < upper`` and the last bin also
    holds the maximum. Columns: keys, bin, lower, upper, count.
    """
    keys = list(keys)
    v = df.select(*keys, finite(value).alias("_v")).where(F.col("_v").isNotNull())
    stats = v.groupBy(*keys).agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    stats = stats.select(
        *keys,
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    def lower(b):
        return F.col("_lo") + b * F.col("_w")

    guess = F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")), F.lit(0)), F.lit(bins - 1))
    # Settle edge cases of floating division against the stated comparisons.
    b = (
        F.when((guess > 0) & (F.col("_v") < lower(guess)), guess - 1)
        .when((guess < bins - 1) & (F.col("_v") >= lower(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counted = (
        v.join(sized(stats), keys)
        .select(*keys, b.cast("int").alias("bin"))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = stats.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    how = "left" if keep_empty else "inner"
    out = grid.join(counted, keys + ["bin"], how).select(
        *keys,
        F.col("bin").cast("int"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out


def price_histogram(listings: DataFrame, price: str = "price", bins: int = 10) -> DataFrame:
    """Per dataset, a ten-bin histogram of finite prices with empty bins kept."""
    h = histogram(listings.select(KEY, price), [KEY], price, bins)
    return h.select(
        F.col(KEY).cast("bigint"),
        "bin",
        "lower",
        "upper",
        F.concat(fixed0("lower"), F.lit("-"), fixed0("upper")).alias("label"),
        "count",
    )


def zone_price_quartiles(listings: DataFrame, price: str = "price", zone: str = "zone_id") -> DataFrame:
    """Per dataset and zone: min, quartiles (linear interpolation) and max of finite prices."""
    v = listings.select(KEY, zone, finite(price).alias("_p")).where(
        F.col("_p").isNotNull() & F.col(zone).isNotNull()
    )
    ext = v.groupBy(KEY, zone).agg(F.min("_p").alias("min"), F.max("_p").alias("max"))
    q = exact_quantiles(v, [KEY, zone], "_p", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return ext.join(q, [KEY, zone]).select(
        F.col(KEY).cast("bigint"),
        F.col(zone).cast("bigint").alias("zone_id"),
        "min",
        "q1",
        "median",
        "q3",
        "max",
    )


def zone_mean_price(listings: DataFrame, price: str = "price", zone: str = "zone_id") -> DataFrame:
    """Per dataset and zone: rows with a finite price and their mean price (2 dp)."""
    v = listings.select(KEY, zone, finite(price).alias("_p")).where(
        F.col("_p").isNotNull() & F.col(zone).isNotNull()
    )
    return v.groupBy(KEY, zone).agg(
        F.count(F.lit(1)).alias("n"), round_even(F.avg("_p"), 2).alias("mean_price")
    ).select(F.col(KEY).cast("bigint"), F.col(zone).cast("bigint").alias("zone_id"), F.col("n").cast("bigint"), "mean_price")


def listing_year(c):
    """Calendar year of a typed date: ``YYYY-MM-DD``, ``YYYY-MM-DDTHH:MM:SS``,
    ``DD/MM/YYYY`` or a bare ``YYYY``. Impossible dates and other text give null."""
    s = F.trim(F.col(c).cast("string"))
    iso = F.try_to_timestamp(s, F.lit("yyyy-MM-dd"))
    iso_t = F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    eu = F.try_to_timestamp(s, F.lit("dd/MM/yyyy"))
    return (
        F.when(s.rlike(r"^\d{4}$"), s.cast("int"))
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.year(iso))
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"), F.year(iso_t))
        .when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.year(eu))
    )


def yearly_mean_price(listings: DataFrame, date: str = "listed_on", price: str = "price") -> DataFrame:
    """Per dataset and listing year: rows with a readable date and finite price, and their mean."""
    v = listings.select(KEY, listing_year(date).alias("year"), finite(price).alias("_p")).where(
        F.col("year").isNotNull() & F.col("_p").isNotNull()
    )
    return v.groupBy(KEY, "year").agg(
        F.count(F.lit(1)).alias("n"), round_even(F.avg("_p"), 2).alias("mean_price")
    ).select(F.col(KEY).cast("bigint"), F.col("year").cast("int"), F.col("n").cast("bigint"), "mean_price")


def usable_features(listings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per dataset and numeric candidate: finite count, distinct finite values, sample std, usable."""
    cols = [c for c in (columns or NUMERIC_CANDIDATES) if c in listings.columns]
    stats = listings.groupBy(KEY).agg(
        *[F.count(finite(c)).alias(f"{c}__n") for c in cols],
        *[F.stddev_samp(finite(c)).alias(f"{c}__std") for c in cols],
    )
    long = stats.select(
        KEY,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"{c}__n").alias("n_values"),
                        F.col(f"{c}__std").alias("std"),
                    )
                    for c in cols
                ]
            )
        ),
    )
    cells = listings.select(
        KEY,
        F.explode(
            F.array_compact(
                F.array(
                    *[F.when(is_finite(c), F.struct(F.lit(c).alias("column"), finite(c).alias("v"))) for c in cols]
                )
            )
        ).alias("_s"),
    ).select(KEY, "_s.column", "_s.v")
    distinct = cells.groupBy(KEY, "column", "v").agg(F.count(F.lit(1)).alias("_c")).groupBy(KEY, "column").agg(
        F.count(F.lit(1)).alias("n_distinct")
    )
    out = long.join(distinct, [KEY, "column"], "left").select(
        F.col(KEY).cast("bigint"),
        "column",
        F.col("n_values").cast("bigint"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        "std",
    )
    return out.withColumn(
        "usable", F.coalesce((F.col("n_distinct") >= 2) & (F.col("std") > 1e-9), F.lit(False))
    )


def pairwise_correlations(listings: DataFrame, cols: Sequence[str], keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` per group, each pair on its own
    rows where both values are finite; null when undefined. One aggregate pass."""
    keys = list(keys)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    stats = listings.groupBy(*keys).agg(
        *[pearson(finite(a), finite(b)).alias(f"{a}__{b}") for a, b in pairs]
    )
    entries = []
    for a, b in pairs:
        r = F.col(f"{a}__{b}")
        entries.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.alias("r")))
        entries.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), r.alias("r")))
    for a in cols:
        entries.append(F.struct(F.lit(a).alias("x"), F.lit(a).alias("y"), F.lit(1.0).alias("r")))
    return stats.select(*keys, F.inline(F.array(*entries)))


def correlation_matrix(listings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per dataset, r (4 dp; 0 when undefined) between every ordered pair of usable columns."""
    cols = [c for c in (columns or NUMERIC_CANDIDATES) if c in listings.columns]
    usable = usable_features(listings, cols).where("usable").select(KEY, "column")
    r = pairwise_correlations(listings, cols)
    ux = usable.withColumnRenamed("column", "x")
    uy = usable.withColumnRenamed("column", "y")
    return (
        r.join(ux, [KEY, "x"], "left_semi")
        .join(uy, [KEY, "y"], "left_semi")
        .select(
            F.col(KEY).cast("bigint"),
            "x",
            "y",
            F.coalesce(round_even("r", 4), F.lit(0.0)).alias("r"),
        )
    )


def correlated_pairs(listings: DataFrame, threshold: float = 0.8, columns: Sequence[str] | None = None) -> DataFrame:
    """Per dataset, unordered pairs of usable columns with |r| above ``threshold``."""
    cols = [c for c in (columns or NUMERIC_CANDIDATES) if c in listings.columns]
    order = {c: i for i, c in enumerate(cols)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    m = correlation_matrix(listings, cols)
    kept = m.where((pos[F.col("x")] < pos[F.col("y")]) & (F.abs("r") > threshold))
    # The window runs over the kept pairs only: at most 21 rows per dataset.
    n_pairs = F.count(F.lit(1)).over(Window.partitionBy(KEY)).cast("int")
    return kept.select(KEY, "x", "y", "r", F.abs("r").alias("abs_r"), n_pairs.alias("n_pairs"))


SENSITIVITY_FEATURES = ["area", "rooms", "baths", "year_built", "zone_id", "condition"]


def price_sensitivity(
    listings: DataFrame, target: str = "price", features: Sequence[str] = SENSITIVITY_FEATURES, k: int = 10
) -> DataFrame:
    """Per dataset, each usable feature's correlation with price, impact and volatility.

    Rows with a finite target only. r is 3 dp (0 if undefined), impact = 100 |r|
    and volatility = 100 |std / mean| at 1 dp; features ranked by impact, ties in
    the listed order, top ``k``.
    """
    feats = [c for c in features if c in listings.columns]
    rows = listings.where(is_finite(target))
    usable = usable_features(rows, feats).where("usable").select(KEY, F.col("column").alias("feature"))
    stats = rows.groupBy(KEY).agg(
        *[pearson(finite(c), finite(target)).alias(f"{c}__r") for c in feats],
        *[F.stddev_samp(finite(c)).alias(f"{c}__s") for c in feats],
        *[F.avg(finite(c)).alias(f"{c}__m") for c in feats],
    )
    long = stats.select(
        KEY,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.lit(i).alias("_order"),
                        F.col(f"{c}__r").alias("_r"),
                        F.try_divide(F.col(f"{c}__s"), F.col(f"{c}__m")).alias("_cv"),
                    )
                    for i, c in enumerate(feats)
                ]
            )
        ),
    ).join(usable, [KEY, "feature"], "left_semi")
    r = F.coalesce(round_even("_r", 3), F.lit(0.0))
    cv = F.when(is_finite("_cv"), F.abs("_cv") * 100.0).otherwise(0.0)
    scored = long.select(
        KEY,
        "feature",
        "_order",
        r.alias("r"),
        round_even(F.abs(F.coalesce(F.col("_r"), F.lit(0.0))) * 100.0, 1).alias("impact"),
        round_even(cv, 1).alias("volatility"),
    )
    w = Window.partitionBy(KEY).orderBy(F.desc("impact"), F.asc("_order"))
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(F.col(KEY).cast("bigint"), "feature", "rank", "r", "impact", "volatility")
    )


def approx_price_quantiles(listings: DataFrame, price: str = "price", accuracy: int = 10000) -> DataFrame:
    """Per dataset: approximate quartiles of finite prices from a mergeable sketch.

    ``percentile_approx`` keeps a fixed-size summary per group and merges them
    map-side; the rank error is at most n / ``accuracy``.
    """
    v = listings.select(KEY, finite(price).alias("_p")).where(F.col("_p").isNotNull())
    return v.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_p", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select(
        F.col(KEY).cast("bigint"),
        F.col("n").cast("bigint"),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def approx_distinct_profile(listings: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.02) -> DataFrame:
    """Per dataset and data column: HyperLogLog++ distinct count of non-null, non-NaN values."""
    cols = data_columns(listings, columns)
    stats = listings.groupBy(KEY).agg(
        *[F.approx_count_distinct(F.when(~missing(listings, c), F.col(c)), rsd).alias(c) for c in cols]
    )
    return stats.select(
        F.col(KEY).cast("bigint"),
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("approx_distinct")) for c in cols]
            )
        ),
    )


VIF_FEATURES = ["area", "rooms", "baths", "year_built", "zone_id", "condition"]


def variance_inflation(listings: DataFrame, features: Sequence[str] = VIF_FEATURES) -> DataFrame:
    """Per dataset, each feature's variance inflation factor and collinearity level.

    The correlation matrix of the features on complete rows comes from one
    aggregate; only that small matrix (features x features per dataset) is
    inverted, by one pandas call per dataset row. A singular matrix or a
    constant feature gives +infinity.
    """
    feats = [c for c in features if c in listings.columns]
    complete = listings
    for c in feats:
        complete = complete.where(is_finite(c))
    pairs = [(a, b) for i, a in enumerate(feats) for b in feats[i + 1:]]
    stats = complete.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.stddev_pop(finite(c)).alias(f"s__{c}") for c in feats],
        *[pearson(finite(a), finite(b)).alias(f"r__{a}__{b}") for a, b in pairs],
    ).where(F.col("_n") >= 2)

    def invert(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            k = len(feats)
            constant = any(not (row[f"s__{c}"] > 0) for c in feats)
            r = np.eye(k)
            for i, a in enumerate(feats):
                for j, b in enumerate(feats):
                    if i < j:
                        v = row[f"r__{a}__{b}"]
                        r[i, j] = r[j, i] = 0.0 if pd.isna(v) else v
            vif = np.full(k, np.inf)
            if not constant and np.linalg.cond(r) < 1e12:
                vif = np.diag(np.linalg.inv(r))
            for c, v in zip(feats, vif):
                out.append((int(row[KEY]), c, float(v)))
        return pd.DataFrame(out, columns=[KEY, "feature", "vif"])

    vifs = stats.groupBy(KEY).applyInPandas(invert, f"{KEY} bigint, feature string, vif double")
    level = F.when(F.col("vif") < 5, "low").when(F.col("vif") < 10, "moderate").otherwise("high")
    leveled = vifs.withColumn("level", level)
    n_high = F.sum((F.col("level") == "high").cast("int")).over(Window.partitionBy(KEY)).cast("int")
    return leveled.select(KEY, "feature", "vif", "level", n_high.alias("n_high"))
