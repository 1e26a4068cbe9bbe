"""Jobs over properties that the stored listings show more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homescope.operators import resales
from homescope.sources.tables import listings


def recover_listing_refs(spark: SparkSession, root: str) -> DataFrame:
    return resales.recover_listing_refs(listings(spark, root))


def repeat_sales_index(spark: SparkSession, root: str) -> DataFrame:
    return resales.repeat_sales_index(listings(spark, root))
