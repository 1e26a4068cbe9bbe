"""Ingestion of raw uploaded CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homescope.sources import uploads
from homescope.sources.tables import read_table


def ingest_uploads(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The listing store after the uploaded lines were added to it; rejected lines go to its quarantine."""
    return uploads.ingest(read_table(spark, root, "upload_lines"), store)
