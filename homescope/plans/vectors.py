"""Jobs over the stored face vectors and login or enrolment captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homescope.operators import vectors
from homescope.session import new_work_path
from homescope.sources.tables import append_new, read_table, stored_table


def l2_normalize_gallery(spark: SparkSession, root: str) -> DataFrame:
    return vectors.l2_normalize_gallery(read_table(spark, root, "face_gallery"))


def gallery_integrity(spark: SparkSession, root: str) -> DataFrame:
    return vectors.gallery_integrity(read_table(spark, root, "face_gallery"))


def face_login_check(spark: SparkSession, root: str) -> DataFrame:
    return vectors.face_login_check(read_table(spark, root, "face_captures"), read_table(spark, root, "face_gallery"))


def face_enroll_merge(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The outcome of every enrolment capture. Enrolled vectors are appended to ``<store>/face_gallery``,
    which counts as part of the gallery: the same captures find their keys taken the next time."""
    store = f"{store or new_work_path(spark, 'enrolment')}/face_gallery"
    captures, gallery = read_table(spark, root, "face_captures"), read_table(spark, root, "face_gallery")
    gallery = gallery.unionByName(stored_table(spark, store, gallery.schema))
    append_new(vectors.new_gallery_rows(captures, gallery).select(gallery.columns), store, "user_key")
    return vectors.face_enroll_merge(captures, gallery)
