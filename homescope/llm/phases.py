"""Long jobs in phases that survive lost executors and leave no shuffle files behind."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from homescope.session import cut_lineage, sized


def finished(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read from there.

    Spark deletes shuffle files once its driver has collected the plans that made them. Asking
    for a collection here keeps the disk that a job needs to that of its largest phase.
    """
    df = cut_lineage(df)  # lets go of the plan that made it
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return df


def stored(df: DataFrame) -> DataFrame:
    """As ``finished``, but in columns, which take less room and tell Spark their size. The shuffle
    files of ``df`` go as soon as it is written."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return sized(df)
    finally:
        conf.set(key, before)


def few_at_once(spark: SparkSession, rows: int = 1_000) -> None:
    """Hand Python tasks at most ``rows`` rows at a time from now on in this session: texts are
    long, and Spark's usual 10,000 of them take much of a worker's memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > rows or int(spark.conf.get(key)) <= 0:
        spark.conf.set(key, rows)
