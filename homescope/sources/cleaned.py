"""Writing cleaned copies of datasets and registering them with their parent."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.operators.features import clean_report
from homescope.operators.profile import data_columns
from homescope.session import new_work_path, sized
from homescope.sources.tables import stored_table

CLEAN_SUFFIX = " (Clean)"


def write_cleaned(listings: DataFrame, datasets: DataFrame, out_root: str | None = None) -> DataFrame:
    """Dedupe and drop incomplete rows per dataset, write each cleaned copy under a
    new dataset id, and append one registry row per copy.

    Cleaned rows go to ``<out>/listings``, in a folder per run and new dataset id,
    and registry rows are appended to ``<out>/datasets``, so nothing is
    overwritten. New ids follow the largest of ``datasets`` and of that registry.
    Returns the report with ``new_dataset_id``.
    """
    spark = listings.sparkSession
    out = out_root or new_work_path(spark, "cleaned")
    kept, report = clean_report(listings)
    known = datasets.select(F.col("dataset_id").cast("bigint"))
    known = known.unionByName(stored_table(spark, f"{out}/datasets", known.schema))
    top = known.agg(F.coalesce(F.max("dataset_id"), F.lit(0)).alias("_top"))
    # One row per cleaned dataset: the window runs over the report, not over listings.
    ids = report.crossJoin(top).withColumn(
        "new_dataset_id", (F.col("_top") + F.row_number().over(Window.orderBy("dataset_id"))).cast("bigint")
    ).drop("_top")
    ids = sized(ids)
    mapping = ids.select("dataset_id", "new_dataset_id")
    copies = kept.join(mapping, "dataset_id").drop("dataset_id").withColumnRenamed("new_dataset_id", "dataset_id")
    folder = f"{out}/listings/run={uuid.uuid4().hex}"
    # Few files per dataset, and several tasks for a large one.
    copies.hint("rebalance", F.col("dataset_id")).write.partitionBy("dataset_id").parquet(folder)
    n_cols = len(data_columns(listings))
    parents = datasets.select("dataset_id", "name", "owner_id")
    registry = ids.join(parents, "dataset_id", "left").select(
        F.col("new_dataset_id").alias("dataset_id"),
        F.concat(F.coalesce(F.col("name"), F.concat(F.lit("dataset "), F.col("dataset_id").cast("string"))), F.lit(CLEAN_SUFFIX)).alias("name"),
        F.concat(F.lit(f"{folder}/dataset_id="), F.col("new_dataset_id").cast("string")).alias("location"),
        F.col("rows_after").alias("n_rows"),
        F.lit(n_cols).cast("int").alias("n_columns"),
        F.current_timestamp().alias("uploaded_at"),
        F.coalesce(F.col("owner_id"), F.lit("")).alias("owner_id"),
        F.lit(True).alias("is_clean"),
        F.col("dataset_id").alias("parent_id"),
    )
    registry.write.mode("append").parquet(f"{out}/datasets")
    return ids
