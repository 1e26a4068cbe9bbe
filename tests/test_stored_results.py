"""Jobs that write: what they store can be read back, and a second run adds nothing twice."""

import pytest
from pyspark.sql import functions as F

from homescope.plans import features, uploads, vectors
from homescope.sources.tables import read_table
from homescope.streaming import jobs


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_ingested_files_are_stored_once_and_bad_lines_kept_apart(spark, tmp_path):
    # Made-up lines: one good file with a blank line, and one with a header only.
    lines = [(1, 1, "price,area"), (1, 2, "10,5"), (1, 3, "10,5"), (1, 4, ""), (2, 1, "price,area")]
    spark.createDataFrame(lines, "dataset_id long, line_no long, line string").write.parquet(f"{tmp_path}/upload_lines.parquet")
    for _ in range(2):
        stored = uploads.ingest_uploads(spark, str(tmp_path), f"{tmp_path}/store")
        assert sorted((r.line_no, r.price) for r in stored.collect()) == [(2, 10.0), (3, 10.0)]
        assert [r.reason for r in spark.read.parquet(f"{tmp_path}/store/quarantine").collect()] == ["blank"]


def test_enrolled_vectors_join_the_gallery_once(spark, small, tmp_path):
    root, store = str(tmp_path), f"{tmp_path}/store"
    gallery, captures = read_table(spark, small, "face_gallery"), read_table(spark, small, "face_captures")
    gallery.write.parquet(f"{root}/face_gallery.parquet")
    # Made-up captures of three new people, one of them twice and one row repeated.
    rows = [(1, "new a", [3.0, 4.0]), (2, "new a", [1.0, 0.0]), (3, "new b", [0.0, 2.0]), (3, "new b", [0.0, 2.0]), (4, "new c", [0.0, 0.0]), (5, None, [1.0, 1.0])]
    made = spark.createDataFrame(rows, "capture_id long, user_key string, vector array<double>").selectExpr(
        "capture_id", "user_key", "vector", "timestamp_seconds(capture_id) as captured_at", "'enroll' as purpose"
    )
    made.select([F.col(c).cast(captures.schema[c].dataType) for c in captures.columns]).write.parquet(f"{root}/face_captures.parquet")
    first = vectors.face_enroll_merge(spark, root, store)
    assert {r.capture_id for r in first.where("outcome = 'enrolled'").collect()} == {1, 3, 4}
    again = vectors.face_enroll_merge(spark, root, store)
    assert again.where("outcome = 'enrolled'").isEmpty()
    stored = spark.read.parquet(f"{store}/face_gallery")
    assert {r.user_key: r.vector for r in stored.collect()} == {"new a": [0.6, 0.8], "new b": [0.0, 1.0], "new c": [0.0, 0.0]}
    assert stored.count() == stored.select("vector_id").distinct().count() == 3
    assert stored.join(gallery, "vector_id").isEmpty()


def test_each_cleaning_registers_new_copies(spark, small, tmp_path):
    report = features.clean_datasets(spark, small, str(tmp_path))
    n = report.count()
    features.clean_datasets(spark, small, str(tmp_path))
    registry = spark.read.parquet(f"{tmp_path}/datasets")
    assert registry.count() == registry.select("dataset_id").distinct().count() == 2 * n
    kept = registry.where("n_rows > 0").first()
    assert spark.read.parquet(kept.location).count() == kept.n_rows


@pytest.mark.parametrize(
    "table, job",
    [
        ("listings", jobs.stream_listing_dedupe),
        ("listings", jobs.stream_zone_month_prices),
        ("run_records", jobs.stream_run_status),
        ("face_captures", jobs.stream_login_outcomes),
        ("run_predictions", jobs.stream_run_metrics),
    ],
)
def test_streams_read_tables_of_many_files_and_restart(spark, small, tmp_path, table, job):
    root = str(tmp_path)
    read_table(spark, small, table).repartition(3).write.parquet(f"{root}/{table}.parquet")
    if table == "face_captures":
        read_table(spark, small, "face_gallery").write.parquet(f"{root}/face_gallery.parquet")
    first = job(spark, root, work=f"{root}/work")
    n = first.count()
    assert n == job(spark, root, work=f"{root}/work").count() == job(spark, small).count() > 0
