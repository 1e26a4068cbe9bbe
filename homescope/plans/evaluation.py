"""Evaluation jobs over the stored per-row prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homescope.operators import evaluation
from homescope.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_predictions")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.regression_metrics(_log(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.classification_metrics(_log(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.confusion_matrix(_log(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.roc_curve(_log(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.roc_auc(_log(spark, root))


def residuals(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.residuals(_log(spark, root))


def error_histogram(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.error_histogram(_log(spark, root))


def residual_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.residual_diagnostics(_log(spark, root))


def residual_outliers(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.residual_outliers(_log(spark, root))


def residual_qq(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.residual_qq(_log(spark, root))


def prediction_log_audit(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.prediction_log_audit(
        _log(spark, root), read_table(spark, root, "run_records"), read_table(spark, root, "listings")
    )
