"""Feature preparation, browsing and cleaning of listings.

Per-dataset statistics are one grouped aggregate, written out and joined back on
``dataset_id``, so that Spark knows its size before it plans the join. Category levels are the
distinct category texts, a table sized by the vocabulary, not the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homescope.functions.columns import finite, float_text, is_finite, seeded_hash
from homescope.functions.quantiles import exact_quantiles
from homescope.functions.ranks import rank_slice
from homescope.operators.profile import data_columns, missing
from homescope.session import sized

KEY = "dataset_id"
NULL_TEXT = "[NULL]"


def cell_text(df: DataFrame, c: str) -> Column:
    """A cell as the text a user sees: numbers in plain digits, booleans as
    true/false, missing or non-finite values as ``[NULL]``."""
    t = df.schema[c].dataType
    if isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
        s = float_text(c)
    elif isinstance(t, T.BooleanType):
        s = F.when(F.col(c), F.lit("true")).when(~F.col(c), F.lit("false"))
    else:
        s = F.col(c).cast("string")
    return F.coalesce(s, F.lit(NULL_TEXT))


def search_rows(listings: DataFrame, dataset_id: int, text: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Row ids of a dataset's listings where any rendered cell contains ``text``, ignoring case."""
    rows = listings.where(F.col(KEY) == dataset_id)
    if text.strip() == "":
        return rows.select("row_id")
    cols = data_columns(rows, columns)
    needle = F.lit(text.lower())
    hit = F.exists(F.array(*[F.lower(cell_text(rows, c)) for c in cols]), lambda s: s.contains(needle))
    return rows.where(hit).select("row_id")


def preview_page(listings: DataFrame, dataset_id: int, page: int = 1, size: int = 20) -> DataFrame:
    """One page of a dataset in file (row_id) order with page and row totals.

    Only the rows of the page are ranked (see ``rank_slice``); the page number
    is clamped to the existing pages.
    """
    rows = listings.where(F.col(KEY) == dataset_id).select(KEY, "row_id")
    totals = rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    n_pages = F.greatest(F.lit(1), F.ceil(F.col("n_rows") / F.lit(float(size))))
    totals = totals.withColumn("n_pages", n_pages.cast("bigint")).withColumn(
        "page", F.least(F.greatest(F.lit(int(page)), F.lit(1)), F.col("n_pages")).cast("int")
    )
    bounds = totals.select(
        KEY, ((F.col("page") - 1) * size).alias("lo"), (F.col("page") * size).alias("hi")
    )
    sliced = rank_slice(rows, [KEY], "row_id", bounds, with_rank=True)
    return sliced.join(totals, KEY).select(
        "row_id",
        (F.col("_rank") + 1).cast("bigint").alias("position"),
        "page",
        "n_pages",
        F.col("n_rows").cast("bigint"),
    )


def seeded_sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """At most ``n`` rows, those with the smallest seeded hash of row_id (ties by row_id).

    A global top-n: each task keeps its best ``n`` and one small merge follows.
    """
    return df.withColumn("_h", seeded_hash(seed, "row_id")).orderBy("_h", "row_id").limit(n).drop("_h")


def sample_points(listings: DataFrame, dataset_id: int, n: int = 500, seed: int = 42) -> DataFrame:
    rows = listings.where((F.col(KEY) == dataset_id) & is_finite("area") & is_finite("price") & F.col("rooms").isNotNull())
    picked = seeded_sample(rows.select("row_id", "area", "price", "rooms"), n, seed)
    return picked.select("row_id", "area", "price", F.col("rooms").cast("bigint"))


def bubble_points(listings: DataFrame, dataset_id: int, n: int = 200, seed: int = 42) -> DataFrame:
    """Sampled complete listings with bubble size scaled to 100-1000 over the sample."""
    rows = listings.where(
        (F.col(KEY) == dataset_id)
        & is_finite("area")
        & is_finite("price")
        & F.col("rooms").isNotNull()
        & F.col("zone_id").isNotNull()
    )
    picked = seeded_sample(rows.select("row_id", "area", "price", "rooms", "zone_id"), n, seed)
    ext = picked.agg(F.min("rooms").alias("_smin"), F.max("rooms").alias("_smax"))
    span = (F.col("_smax") - F.col("_smin")).cast("double")
    z = F.when(span == 0, F.lit(100)).otherwise(
        F.floor(F.lit(100.0) + (F.col("rooms") - F.col("_smin")) / span * 900.0)
    )
    return picked.crossJoin(ext).select(
        "row_id",
        F.col("area").alias("x"),
        F.col("price").alias("y"),
        z.cast("int").alias("z"),
        F.col("zone_id").cast("bigint").alias("group"),
    )


SCALE_COLUMNS = ["price", "area", "rooms", "baths", "year_built"]


def min_max_scale(listings: DataFrame, columns: Sequence[str] = SCALE_COLUMNS) -> DataFrame:
    stats = listings.groupBy(KEY).agg(
        *[F.min(finite(c)).alias(f"{c}__lo") for c in columns],
        *[F.max(finite(c)).alias(f"{c}__hi") for c in columns],
    )
    out = []
    for c in columns:
        lo, hi = F.col(f"{c}__lo"), F.col(f"{c}__hi")
        v = finite(c)
        out.append(
            F.when(v.isNull() | lo.isNull(), F.lit(None).cast("double"))
            .when(lo == hi, F.lit(0.5))
            .otherwise((v - lo) / (hi - lo))
            .alias(c)
        )
    return listings.select("row_id", KEY, *columns).join(sized(stats), KEY, "left").select("row_id", *out)


def iqr_outlier_flags(listings: DataFrame, columns: Sequence[str] = ("price", "area"), k: float = 1.5) -> DataFrame:
    """Tukey's fences per dataset: flag finite values beyond k interquartile ranges."""
    cells = listings.select(
        KEY,
        F.explode(F.array(*[F.struct(F.lit(c).alias("_col"), finite(c).alias("_v")) for c in columns])).alias("_s"),
    ).select(KEY, "_s._col", "_s._v")
    q = exact_quantiles(cells, [KEY, "_col"], "_v", [0.25, 0.75], ["_q1", "_q3"])
    wide = q.groupBy(KEY).agg(
        *[F.max(F.when(F.col("_col") == c, F.col("_q1"))).alias(f"{c}__q1") for c in columns],
        *[F.max(F.when(F.col("_col") == c, F.col("_q3"))).alias(f"{c}__q3") for c in columns],
    )
    flags = []
    for c in columns:
        q1, q3 = F.col(f"{c}__q1"), F.col(f"{c}__q3")
        iqr = q3 - q1
        v = finite(c)
        flags.append(
            F.when(v.isNull(), F.lit(None).cast("boolean"))
            .otherwise(F.coalesce((v < q1 - k * iqr) | (v > q3 + k * iqr), F.lit(False)))
            .alias(f"{c}_outlier")
        )
    return listings.select("row_id", KEY, *columns).join(sized(wide), KEY, "left").select("row_id", *flags)


IMPUTE_COLUMNS = ["area", "rooms", "baths", "year_built", "zone_id", "condition"]


def category_mode(listings: DataFrame, category: str = "category") -> DataFrame:
    """Per dataset, the most frequent exact category text, ties to the smallest."""
    counts = listings.where(F.col(category).isNotNull()).groupBy(KEY, category).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(KEY).agg(
        F.min_by(category, F.struct((-F.col("_n")).alias("n"), F.col(category).alias("c"))).alias("_mode")
    )


def impute_features(listings: DataFrame, columns: Sequence[str] = IMPUTE_COLUMNS, category: str = "category") -> DataFrame:
    means = listings.groupBy(KEY).agg(*[F.avg(finite(c)).alias(f"{c}__m") for c in columns])
    mode = category_mode(listings, category)
    base = listings.select("row_id", KEY, *columns, category).join(sized(means), KEY, "left").join(sized(mode), KEY, "left")
    return base.select(
        "row_id",
        *[F.coalesce(finite(c), F.col(f"{c}__m"), F.lit(0.0)).alias(c) for c in columns],
        F.coalesce(F.col(category), F.col("_mode")).alias(category),
    )


def category_levels(listings: DataFrame, category: str = "category") -> DataFrame:
    """Distinct non-null texts with their 0-based position in code-point order.

    The window runs over the distinct-level table only (the vocabulary), never
    over listing rows.
    """
    levels = listings.where(F.col(category).isNotNull()).select(F.col(category).alias("level")).distinct()
    return levels.withColumn("code", (F.row_number().over(Window.orderBy("level")) - 1).cast("int"))


def label_encode(listings: DataFrame, category: str = "category") -> DataFrame:
    levels = category_levels(listings, category)
    return listings.select("row_id", category).join(
        levels, F.col(category) == F.col("level"), "left"
    ).select("row_id", F.col(category).alias("category"), "code")


def one_hot_encode(listings: DataFrame, category: str = "category") -> DataFrame:
    """Indicators for every sorted level but the first; null or first level give all zeros."""
    levels = category_levels(listings, category)
    width = levels.agg(F.count(F.lit(1)).alias("_L"))
    coded = listings.select("row_id", category).join(levels, F.col(category) == F.col("level"), "left").crossJoin(width)
    slots = F.when(F.col("_L") > 1, F.sequence(F.lit(1), F.col("_L") - 1)).otherwise(F.array().cast("array<int>"))
    ind = F.transform(slots, lambda i: F.when(F.col("code") == i, F.lit(1)).otherwise(F.lit(0)))
    return coded.select("row_id", ind.alias("indicators"))


STANDARDIZE_COLUMNS = ["area", "rooms", "baths", "year_built", "zone_id"]


def standardize_features(listings: DataFrame, columns: Sequence[str] = STANDARDIZE_COLUMNS) -> DataFrame:
    stats = listings.groupBy(KEY).agg(
        *[F.avg(finite(c)).alias(f"{c}__m") for c in columns],
        *[F.stddev_pop(finite(c)).alias(f"{c}__s") for c in columns],
    )
    out = []
    for c in columns:
        m, s = F.col(f"{c}__m"), F.col(f"{c}__s")
        v = finite(c)
        out.append(F.when(s == 0, v - m).otherwise((v - m) / s).alias(c))
    return listings.select("row_id", KEY, *columns).join(sized(stats), KEY, "left").select("row_id", *out)


TASK_CANDIDATES = ["price", "area", "rooms", "baths", "year_built", "zone_id", "condition", "category", "garage", "pool"]


def infer_task(listings: DataFrame, candidates: Sequence[str] = TASK_CANDIDATES, max_classes: int = 30) -> DataFrame:
    """Per dataset and candidate target: classification or regression, and the class count."""
    cols = [c for c in candidates if c in listings.columns]
    discrete = [c for c in cols if not isinstance(listings.schema[c].dataType, (T.DoubleType, T.FloatType))]
    cells = listings.select(
        KEY,
        F.explode(
            F.array_compact(
                F.array(
                    *[
                        F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("target"), F.col(c).cast("string").alias("v")))
                        for c in discrete
                    ]
                )
            )
        ).alias("_s"),
    ).select(KEY, "_s.target", "_s.v")
    distinct = cells.groupBy(KEY, "target", "v").agg(F.count(F.lit(1)).alias("_c")).groupBy(KEY, "target").agg(
        F.count(F.lit(1)).alias("_k")
    )
    kinds = F.create_map(
        *[x for c in cols for x in (F.lit(c), F.lit(listings.schema[c].dataType.simpleString()))]
    )
    grid = listings.select(KEY).distinct().select(KEY, F.explode(F.array(*[F.lit(c) for c in cols])).alias("target"))
    joined = grid.join(distinct, [KEY, "target"], "left").withColumn("_type", kinds[F.col("target")])
    k = F.coalesce(F.col("_k"), F.lit(0))
    task = (
        F.when(F.col("_type").isin("string", "boolean"), F.lit("classification"))
        .when(F.col("_type").isin("bigint", "int", "smallint", "tinyint") & (k <= max_classes), F.lit("classification"))
        .otherwise(F.lit("regression"))
    )
    return joined.select(
        F.col(KEY).cast("bigint"),
        "target",
        task.alias("task"),
        F.when(task == "classification", k).cast("bigint").alias("n_classes"),
    )


def split_quotas(classes: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Per group and class: test rows so that quotas round share x size and sum to
    ceil(share x group size). Input: keys, cls, n. Adds ``t`` (the class quota),
    ``stratified`` and ``total``.

    Each class first gets floor(share x n); the rows still owed go to the classes
    with the largest fractional parts (ties by class text). The windows run over
    the class table, one row per class.
    """
    keys = list(keys)
    g = Window.partitionBy(*keys)
    q = classes.withColumn("_q", F.col("n") * F.lit(share))
    q = q.withColumn("_base", F.floor("_q")).withColumn("_frac", F.col("_q") - F.floor("_q"))
    q = q.withColumn("total", F.ceil(F.sum("n").over(g) * F.lit(share)))
    q = q.withColumn("_owed", F.col("total") - F.sum("_base").over(g))
    q = q.withColumn("_order", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("_frac"), "cls")))
    q = q.withColumn("stratified", F.min("n").over(g) >= 2)
    return q.withColumn("t", (F.col("_base") + F.when(F.col("_order") <= F.col("_owed"), 1).otherwise(0)).cast("bigint"))


def assign_split(rows: DataFrame, keys: Sequence[str], label: str | None, share: float, seed: int) -> DataFrame:
    """Adds ``split`` (train or test) with exactly ceil(share x n) test rows per group.

    Stratified by ``label`` when every class has at least 2 rows, else plain.
    Test rows are those with the smallest seeded hash of row_id in their
    class (or group), found with ``rank_slice`` so no class is ranked in one task.
    """
    keys = list(keys)
    cls = F.col(label) if label else F.lit("")
    base = rows.withColumn("_cls", cls).withColumn("_h", seeded_hash(seed, "row_id"))
    classes = base.groupBy(*keys, F.col("_cls").alias("cls")).agg(F.count(F.lit(1)).alias("n"))
    quotas = split_quotas(classes, keys, share)
    plain = quotas.groupBy(*keys).agg(F.first("total").alias("total"), F.first("stratified").alias("stratified"))
    strat_bounds = quotas.where("stratified").select(*keys, F.col("cls").alias("_cls"), F.lit(0).alias("lo"), F.col("t").alias("hi"))
    plain_bounds = plain.where(~F.col("stratified")).select(*keys, F.lit(0).alias("lo"), F.col("total").alias("hi"))
    strat_rows = base.join(plain.where("stratified").select(*keys), keys, "left_semi")
    plain_rows = base.join(plain.where(~F.col("stratified")).select(*keys), keys, "left_semi")
    test_strat = rank_slice(strat_rows.select(*keys, "_cls", "_h", "row_id"), keys + ["_cls"], "_h", strat_bounds, tie=["row_id"])
    test_plain = rank_slice(plain_rows.select(*keys, "_cls", "_h", "row_id"), keys, "_h", plain_bounds, tie=["row_id"])
    test_ids = test_strat.select("row_id").unionByName(test_plain.select("row_id")).withColumn("_test", F.lit(True))
    out = base.join(test_ids, "row_id", "left")
    return out.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_test", "_cls", "_h")


def train_test_split(listings: DataFrame, dataset_id: int, test_share: float = 0.2, seed: int = 42, label: str = "category") -> DataFrame:
    rows = listings.where((F.col(KEY) == dataset_id) & F.col(label).isNotNull()).select("row_id", KEY, label)
    return assign_split(rows, [KEY], label, test_share, seed).select("row_id", "split")


def clean_report(listings: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Dedupe then drop rows with any missing cell, per dataset.

    Returns ``(kept, report)``. Of each set of rows equal in every data column
    the lowest row_id is kept (grouping treats null = null and NaN = NaN).
    """
    cols = data_columns(listings, columns)
    nulls = sum((missing(listings, c).cast("int") for c in cols), F.lit(0))
    firsts = listings.groupBy(KEY, *cols).agg(
        F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("_copies"), F.first(nulls).alias("_nulls")
    )
    per = firsts.groupBy(KEY).agg(
        F.sum("_copies").alias("rows_before"),
        F.count(F.lit(1)).alias("_deduped"),
        F.count_if(F.col("_nulls") == 0).alias("rows_after"),
        F.sum(F.when(F.col("_nulls") > 0, F.col("_nulls")).otherwise(0)).alias("null_cells_removed"),
    )
    report = per.select(
        F.col(KEY).cast("bigint"),
        F.col("rows_before").cast("bigint"),
        F.col("rows_after").cast("bigint"),
        (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("rows_removed"),
        (F.rint((F.col("rows_before") - F.col("rows_after")) * 100.0 / F.col("rows_before") * 100.0) / 100.0).alias(
            "pct_removed"
        ),
        (F.col("rows_before") - F.col("_deduped")).cast("bigint").alias("duplicates_removed"),
        F.col("null_cells_removed").cast("bigint"),
    )
    kept_ids = firsts.where(F.col("_nulls") == 0).select("row_id")
    kept = listings.join(kept_ids, "row_id", "left_semi")
    return kept, report

