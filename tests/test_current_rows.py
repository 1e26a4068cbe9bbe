"""Results follow the stored rows, also where some are unusual."""

import os

from pyspark.sql import functions as F

from homescope.operators import clustering, vectors
from homescope.plans import anomalies
from homescope.sources.tables import listings


def test_scores_cover_listings_added_later(spark, small, tmp_path):
    rows = listings(spark, small).where("dataset_id <> 7")
    rows.write.parquet(str(tmp_path / "listings.parquet"))
    first = anomalies.price_anomaly_scores(spark, str(tmp_path)).count()
    rows.withColumn("row_id", F.col("row_id") + 10_000_000).write.mode("append").parquet(str(tmp_path / "listings.parquet"))
    assert anomalies.price_anomaly_scores(spark, str(tmp_path)).count() == 2 * first


def test_a_stored_null_vector_is_invalid_and_not_unknown(spark):
    gallery = spark.createDataFrame([(1, "a", None)], "vector_id long, user_key string, vector array<double>")
    captures = spark.createDataFrame([(1, "a", "login", [1.0]), (2, "b", "login", [1.0]), (3, None, "login", [1.0])], "capture_id long, user_key string, purpose string, vector array<double>")
    got = {r["capture_id"]: r["outcome"] for r in vectors.face_login_check(captures, gallery).collect()}
    assert got == {1: "invalid_stored", 2: "unknown_key", 3: "unknown_key"}


def test_clusters_start_from_different_points_where_most_rows_repeat(spark):
    rows = [(i, 1, [0.0, 0.0]) for i in range(5000)] + [(5000 + i, 1, [float(i), 1.0]) for i in range(3)]
    centres = clustering.initial_centres(spark.createDataFrame(rows, "row_id long, dataset_id long, x array<double>"), 4, 5, 42)
    assert len(centres) == 20 and len({(s, tuple(x)) for s, x in zip(centres["start"], centres["x"])}) == 20
