"""A number of its own for every row of a table whose ids may repeat or be missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.session import cut_lineage


def with_row_keys(rows: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``rows`` with a column ``key``, a whole number that no other row has.

    It is the id itself where every row has one of its own. Otherwise rows are numbered in the
    order of their ids, those without an id last, so that the first row by id is also the first
    by key.
    """
    ids = rows.select(F.col(id_col).cast("long").alias("id")).groupBy("id").agg(F.count("*").alias("n"))
    if ids.where("id is null or n > 1").isEmpty():
        return rows.withColumn(key, F.col(id_col).cast("long"))
    in_order = rows.orderBy(F.col(id_col).cast("long").asc_nulls_last(), F.xxhash64(text_col))
    return cut_lineage(in_order.withColumn(key, F.monotonically_increasing_id()))
