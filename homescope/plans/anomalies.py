"""Isolation-forest anomaly jobs over the stored listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homescope.operators import isolation
from homescope.sources.tables import listings


def price_anomaly_scores(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return _scores(spark, root, seed).select("row_id", "score", "flagged")


def _scores(spark: SparkSession, root: str, seed: int) -> DataFrame:
    return isolation.anomaly_scores(listings(spark, root), seed=seed)


def _scored(spark: SparkSession, root: str, seed: int):
    return listings(spark, root), _scores(spark, root, seed)


def price_anomalies(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return isolation.price_anomalies(*_scored(spark, root, seed))


def anomaly_summary(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return isolation.anomaly_summary(*_scored(spark, root, seed))


def top_anomalies(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return isolation.top_anomalies(*_scored(spark, root, seed))
