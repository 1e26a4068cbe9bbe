"""Readers for the stored Parquet tables.

Every table lives as ``<root>/<name>.parquet``. Readers return lazy frames so
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLES = (
    "listings",
    "datasets",
    "upload_lines",
    "run_records",
    "run_predictions",
    "face_gallery",
    "face_captures",
    "appraisal_requests",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, without rows when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows whose ``key`` the table at ``path`` lacks, and return that table.

    A job that is started again with the same rows adds nothing twice, and nothing is overwritten.
    """
    spark = rows.sparkSession
    done = stored_table(spark, path, rows.schema).select(F.col(key).alias("_done"))
    new = rows.join(done, F.col(key).eqNullSafe(F.col("_done")), "left_anti")
    new.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")
