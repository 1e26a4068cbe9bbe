"""Model evaluation from a per-row prediction log.

Input rows: ``run_id, row_id, split, task, actual, predicted, score``. Retried
writes repeat rows, so each job first keeps one copy of every row. One run may
hold a large share of the log; every per-run statistic is therefore a
partial/final aggregate (or a stats join), never a window over a run's rows.
The ROC jobs aggregate to one row per distinct score first and cut each run's
scores into ranges, whose running sums are taken apart and joined up.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.functions.columns import fixed0, round_even
from homescope.functions.quantiles import exact_quantiles
from homescope.functions.ranks import in_buckets, running_totals
from homescope.session import sized

RUN = "run_id"
LOG_COLUMNS = ["run_id", "row_id", "split", "task", "actual", "predicted", "score"]


def unique_rows(log: DataFrame) -> DataFrame:
    """One copy of each logged row (retries write exact copies)."""
    return log.select(*LOG_COLUMNS).distinct()


def usable(log: DataFrame, task: str) -> DataFrame:
    """Unique rows of ``task`` whose prediction is a number."""
    rows = unique_rows(log.where(F.col("task") == task))
    return rows.where(F.col("predicted").isNotNull() & ~F.isnan("predicted"))


def regression_metrics(log: DataFrame) -> DataFrame:
    rows = usable(log, "regression")
    sq = F.pow(F.col("actual") - F.col("predicted"), 2)
    test = F.col("split") == "test"
    train = F.col("split") == "train"
    agg = rows.groupBy(RUN).agg(
        F.count_if(train).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.avg(F.when(train, sq)).alias("train_mse"),
        F.avg(F.when(test, sq)).alias("test_mse"),
        F.var_pop(F.when(test, F.col("actual"))).alias("_var"),
    )
    r2 = F.when((F.col("n_test") > 0) & (F.col("_var") > 0), F.lit(1.0) - F.col("test_mse") / F.col("_var"))
    return agg.select(
        RUN,
        F.col("n_train").cast("bigint"),
        F.col("n_test").cast("bigint"),
        "train_mse",
        "test_mse",
        r2.alias("test_r2"),
    )


def weighted_scores(counts: DataFrame, keys) -> DataFrame:
    """Accuracy and class-size-weighted precision, recall and F1 from confusion counts.

    ``counts``: keys, actual, predicted, n. Returns keys, n, accuracy, precision, recall, f1.
    """
    keys = list(keys)
    correct = counts.where(F.col("actual") == F.col("predicted")).groupBy(*keys, F.col("actual").alias("label")).agg(
        F.sum("n").alias("tp")
    )
    by_actual = counts.groupBy(*keys, F.col("actual").alias("label")).agg(F.sum("n").alias("support"))
    by_pred = counts.groupBy(*keys, F.col("predicted").alias("label")).agg(F.sum("n").alias("npred"))
    labels = by_actual.join(by_pred, keys + ["label"], "full").join(correct, keys + ["label"], "left").fillna(
        0, ["tp", "support", "npred"]
    )
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("npred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(p * r * 2.0, p + r), F.lit(0.0))
    per = labels.select(*keys, "tp", "support", p.alias("p"), r.alias("r"), f1.alias("f1"))
    return per.groupBy(*keys).agg(
        F.sum("support").alias("n"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("p") * F.col("support")) / F.sum("support")).alias("precision"),
        (F.sum(F.col("r") * F.col("support")) / F.sum("support")).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1"),
    )


def classification_metrics(log: DataFrame) -> DataFrame:
    rows = usable(log, "classification")
    counts = rows.groupBy(RUN, "split", "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    scores = weighted_scores(counts, [RUN, "split"])
    test = scores.where(F.col("split") == "test").drop("split")
    train = scores.where(F.col("split") == "train").select(RUN, F.col("precision").alias("train_precision"))
    return test.join(train, RUN, "left").select(
        RUN, F.col("n").cast("bigint").alias("n_test"), "accuracy", "precision", "recall", "f1", "train_precision"
    )


def confusion_matrix(log: DataFrame) -> DataFrame:
    rows = usable(log, "classification").where(F.col("split") == "test")
    counts = rows.groupBy(RUN, F.col("actual").cast("bigint").alias("actual"), F.col("predicted").cast("bigint").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    labels = (
        counts.select(RUN, F.col("actual").alias("label"))
        .union(counts.select(RUN, F.col("predicted").alias("label")))
        .distinct()
    )
    grid = labels.withColumnRenamed("label", "actual").join(labels.withColumnRenamed("label", "predicted"), RUN)
    return grid.join(counts, [RUN, "actual", "predicted"], "left").select(
        RUN, "actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def score_counts(log: DataFrame) -> DataFrame:
    """Per two-class run and distinct test score: positives and negatives at that score,
    with the run's totals. Runs lacking either class are dropped."""
    rows = unique_rows(log).where((F.col("split") == "test") & F.col("score").isNotNull())
    pos = F.col("actual") == 1
    per = rows.groupBy(RUN, "score").agg(
        F.count_if(pos).alias("pos"), F.count_if(~pos | F.col("actual").isNull()).alias("neg")
    )
    totals = per.groupBy(RUN).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return per.join(totals.where((F.col("P") > 0) & (F.col("N") > 0)), RUN)


def _cumulative(per: DataFrame, buckets: int | None = None) -> DataFrame:
    """Running counts of scores at or above each distinct score (highest first)."""
    return running_totals(in_buckets(per, [RUN], "score", buckets), [RUN], "score", {"tp": "pos", "fp": "neg"})


def roc_curve(log: DataFrame, buckets: int | None = None) -> DataFrame:
    """Points of each run's ROC curve; those on a straight line between their neighbours are left out.

    A threshold is on such a line when it and the next lower one add equally many positives and
    negatives. The first and the last threshold stay.
    """
    cum = _cumulative(score_counts(log), buckets)
    step = F.struct("pos", "neg")
    across = Window.partitionBy(RUN).orderBy(F.desc("_b"))
    heads = cum.groupBy(RUN, "_b").agg(F.max_by(step, "score").alias("head"))
    heads = heads.select(RUN, "_b", F.lead("head").over(across).alias("next_head"), (F.row_number().over(across) == 1).alias("top"))
    within = Window.partitionBy(RUN, "_b").orderBy(F.desc("score"))
    steps = cum.join(heads, [RUN, "_b"]).withColumns(
        {
            "following": F.coalesce(F.lead(step).over(within), "next_head"),
            "first": F.col("top") & (F.row_number().over(within) == 1),
        }
    )
    kept = steps.where(F.col("first") | F.col("following").isNull() | (F.col("following") != step))
    kept = running_totals(kept.withColumn("one", F.lit(1)), [RUN], "score", {"point": "one"})
    origin = kept.select(RUN, "P", "N").distinct().select(
        RUN, "P", "N", F.lit(0).alias("point"), F.lit(None).cast("double").alias("score"),
        F.lit(0).cast("bigint").alias("fp"), F.lit(0).cast("bigint").alias("tp"),
    )
    pts = kept.select(RUN, "P", "N", "point", "score", "fp", "tp").unionByName(origin)
    return pts.select(
        RUN,
        F.col("point").cast("int"),
        F.col("score").alias("threshold"),
        round_even(F.col("fp") / F.col("N"), 4).alias("fpr"),
        round_even(F.col("tp") / F.col("P"), 4).alias("tpr"),
    )


def roc_auc(log: DataFrame) -> DataFrame:
    """Area under the ROC curve: pairs ranked correctly over all (positive, negative) pairs,
    ties counting half."""
    cum = _cumulative(score_counts(log))
    # Negatives scored strictly below this score: N minus those at or above it.
    below = F.col("N") - F.col("fp")
    pairs = F.col("pos") * (below + 0.5 * F.col("neg"))
    return cum.groupBy(RUN).agg(
        (F.sum(pairs) / (F.first("P") * F.first("N"))).alias("auc"),
        F.first("P").cast("bigint").alias("n_pos"),
        F.first("N").cast("bigint").alias("n_neg"),
    )


def test_residuals(log: DataFrame) -> DataFrame:
    rows = usable(log, "regression").where(F.col("split") == "test")
    return rows.select(RUN, "row_id", "actual", "predicted", (F.col("actual") - F.col("predicted")).alias("residual"))


def residuals(log: DataFrame) -> DataFrame:
    res = test_residuals(log)
    ends = res.groupBy(RUN).agg(
        F.least(F.min("actual"), F.min("predicted")).alias("line_min"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("line_max"),
    )
    return res.join(sized(ends), RUN).select(RUN, "row_id", "actual", "predicted", "residual", "line_min", "line_max")


def error_histogram(log: DataFrame, bins: int = 12) -> DataFrame:
    """Twelve equal-width bins of test residuals per run, empty bins dropped."""
    res = test_residuals(log)
    stats = res.groupBy(RUN).agg(F.min("residual").alias("_lo"), F.max("residual").alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / float(bins)
    guess = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.greatest(F.floor((F.col("residual") - F.col("_lo")) / w), F.lit(0)), F.lit(bins - 1))
    )

    def lower(b):
        return F.col("_lo") + b * w

    b = (
        F.when((guess > 0) & (F.col("residual") < lower(guess)), guess - 1)
        .when((guess < bins - 1) & (F.col("_hi") > F.col("_lo")) & (F.col("residual") >= lower(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counted = res.join(sized(stats), RUN).select(RUN, b.cast("int").alias("bin"), "_lo", "_hi").groupBy(
        RUN, "bin", "_lo", "_hi"
    ).agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        RUN, "bin", fixed0(lower(F.col("bin"))).alias("label"), F.col("count").cast("bigint")
    )


def residual_stats(log: DataFrame) -> DataFrame:
    res = test_residuals(log)
    return res.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow("residual", 2)).alias("mse"),
        F.var_pop("actual").alias("_var"),
        F.avg("residual").alias("mean_residual"),
        F.stddev_samp("residual").alias("std_residual"),
    )


def _standardized():
    return (F.col("residual") - F.col("mean_residual")) / F.col("std_residual")


def residual_diagnostics(log: DataFrame) -> DataFrame:
    stats = residual_stats(log).where(F.col("n") >= 2)
    res = test_residuals(log).join(sized(stats.select(RUN, "mean_residual", "std_residual")), RUN)
    outliers = res.where((F.col("std_residual") > 0) & (F.abs(_standardized()) > 3)).groupBy(RUN).agg(
        F.count(F.lit(1)).alias("n_outliers")
    )
    return stats.join(outliers, RUN, "left").select(
        RUN,
        F.col("n").cast("bigint"),
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var")).alias("r2"),
        "mean_residual",
        "std_residual",
        F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"),
    )


def residual_outliers(log: DataFrame, z: float = 3.0) -> DataFrame:
    stats = residual_stats(log).select(RUN, "mean_residual", "std_residual")
    res = test_residuals(log).join(sized(stats), RUN).where(F.col("std_residual") > 0)
    return res.withColumn("standardized", _standardized()).where(F.abs("standardized") > z).select(
        RUN, "row_id", "residual", "standardized", "actual", "predicted"
    )


def residual_qq(log: DataFrame, points: int = 100) -> DataFrame:
    """Normal quantiles against quantiles of standardized test residuals.

    Standardizing is increasing and linear, so the observed quantile is the
    residual quantile, standardized; the residual quantiles are exact.
    """
    stats = residual_stats(log).where(F.col("std_residual") > 0).select(RUN, "mean_residual", "std_residual")
    probs = [(i - 0.5) / points for i in range(1, points + 1)]
    res = test_residuals(log).join(stats.select(RUN), RUN, "left_semi")
    q = exact_quantiles(res, [RUN], "residual", probs, long=True)
    normal = NormalDist()
    theory = F.create_map(*[x for i, p in enumerate(probs) for x in (F.lit(i), F.lit(normal.inv_cdf(p)))])
    return q.join(stats, RUN).select(
        RUN,
        (F.col("qi") + 1).cast("int").alias("i"),
        theory[F.col("qi")].alias("theoretical"),
        ((F.col("q") - F.col("mean_residual")) / F.col("std_residual")).alias("observed"),
    )


def prediction_log_audit(log: DataFrame, runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Per logged run: repeated rows, unusable predictions, unknown run, unknown listing rows."""
    copies = log.groupBy(*LOG_COLUMNS, "logged_at").agg(F.count(F.lit(1)).alias("_c"))
    per_run = copies.groupBy(RUN).agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("predicted").isNull() | F.isnan("predicted"), F.col("_c")).otherwise(0)).alias(
            "bad_predicted"
        ),
    )
    known_rows = listings.select(F.col("row_id").alias("_rid"), F.lit(True).alias("_known"))
    unknown = (
        log.select(RUN, "row_id")
        .join(known_rows, F.col("row_id") == F.col("_rid"), "left")
        .groupBy(RUN)
        .agg(F.count_if(F.col("_known").isNull()).alias("unknown_rows"))
    )
    tests = log.where(F.col("split") == "test").select(RUN, "row_id").distinct().groupBy(RUN).agg(
        F.count(F.lit(1)).alias("n_test")
    )
    known_runs = runs.select(RUN).distinct().withColumn("_run_known", F.lit(True))
    return (
        per_run.join(unknown, RUN, "left")
        .join(tests, RUN, "left")
        .join(known_runs, RUN, "left")
        .select(
            RUN,
            F.col("n_rows").cast("bigint"),
            (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
            F.col("bad_predicted").cast("bigint"),
            F.col("_run_known").isNull().alias("unknown_run"),
            F.coalesce("unknown_rows", F.lit(0)).cast("bigint").alias("unknown_rows"),
            F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        )
    )

