"""Streaming jobs over the stored tables, drained to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homescope.streaming import jobs


def stream_listing_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stream_listing_dedupe(spark, root)


def stream_zone_month_prices(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stream_zone_month_prices(spark, root)


def stream_run_status(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stream_run_status(spark, root)


def stream_login_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stream_login_outcomes(spark, root)


def stream_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stream_run_metrics(spark, root)
