"""Stored face vectors: normalization, integrity checks, login checks and enrolment.

Vectors are ``array<double>`` columns handled with Spark's higher-order
functions (``aggregate``, ``zip_with``, ``exists``), which run inside
generated code. A login compares each capture with the one vector stored
under the same key: an equi-join on the key, not a nearest-neighbour search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.functions.columns import is_finite

# Logins closer than this Euclidean distance to the stored vector match.
MATCH_DISTANCE = 0.07
# Length of a face-landmark vector.
VECTOR_LENGTH = 1404


def has_bad_element(v: Column) -> Column:
    return F.exists(v, lambda x: x.isNull() | F.isnan(x))


def invalid_vector(v: Column) -> Column:
    """Null, empty, or holding a null or NaN element."""
    return v.isNull() | (F.size(v) == 0) | has_bad_element(v)


def norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(df: DataFrame, col: str = "vector") -> DataFrame:
    """Adds ``norm`` and rescales ``col`` to unit length; zero vectors stay as they are."""
    v = F.col(col)
    bad = v.isNull() | has_bad_element(v)
    # The length goes into its own column first so the division does not recompute it per element.
    with_norm = df.withColumn("norm", F.when(~bad, norm(v)))
    n = F.col("norm")
    scaled = F.when(n == 0, v).otherwise(F.transform(v, lambda x: x / n))
    return with_norm.withColumn(col, F.when(~bad, scaled))


def l2_normalize_gallery(gallery: DataFrame) -> DataFrame:
    return l2_normalize(gallery.select("vector_id", "vector")).select("vector_id", "norm", "vector")


def gallery_integrity(gallery: DataFrame, length: int = VECTOR_LENGTH, tol: float = 1e-6) -> DataFrame:
    v = F.col("vector")
    status = (
        F.when(v.isNull(), "null")
        .when(F.size(v) == 0, "empty")
        .when(F.size(v) != length, "wrong_length")
        .when(F.exists(v, lambda x: ~is_finite(x)), "non_finite")
        .when(F.forall(v, lambda x: x == 0), "zero")
        .when(F.abs(norm(v) - 1.0) > tol, "not_unit")
        .otherwise("valid")
    )
    keys = gallery.groupBy("user_key").agg(F.count(F.lit(1)).alias("_n"))
    return gallery.join(keys, "user_key", "left").select(
        "vector_id",
        "user_key",
        status.alias("status"),
        F.coalesce(F.col("user_key").isNotNull() & (F.col("_n") > 1), F.lit(False)).alias("duplicate_key"),
    )


def stored_vectors(gallery: DataFrame) -> DataFrame:
    """Per key, the vector of its lowest vector_id."""
    return gallery.where(F.col("user_key").isNotNull()).groupBy("user_key").agg(
        F.min_by("vector", "vector_id").alias("_stored"), F.lit(True).alias("_known")
    )


def login_outcomes(captures: DataFrame, gallery: DataFrame, threshold: float = MATCH_DISTANCE) -> DataFrame:
    """Outcome and distance for every login capture (all capture columns kept)."""
    logins = captures.where(F.col("purpose") == "login")
    joined = logins.join(stored_vectors(gallery), "user_key", "left")
    probe, stored = F.col("vector"), F.col("_stored")
    dist = F.sqrt(
        F.aggregate(F.zip_with(probe, stored, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    )
    unknown = F.col("_known").isNull()
    bad_stored = invalid_vector(stored) | (F.size(stored) != F.size(probe))
    with_d = joined.withColumn(
        "distance", F.when(~unknown & ~invalid_vector(probe) & ~bad_stored, dist)
    )
    outcome = (
        F.when(unknown, "unknown_key")
        .when(invalid_vector(probe), "invalid_probe")
        .when(bad_stored, "invalid_stored")
        .when(F.col("distance") < threshold, "match")
        .otherwise("no_match")
    )
    return with_d.withColumn("outcome", outcome).drop("_stored", "_known")


def face_login_check(captures: DataFrame, gallery: DataFrame) -> DataFrame:
    return login_outcomes(captures, gallery).select("capture_id", "user_key", "outcome", "distance")


def enrolment_outcomes(captures: DataFrame, gallery: DataFrame) -> DataFrame:
    """Outcome of every enrolment capture against the gallery and earlier captures of the batch.

    Among valid captures of a key not yet stored, the earliest (by captured_at,
    then capture_id) is enrolled and the rest find the key taken.
    """
    enrol = captures.where(F.col("purpose") == "enroll")
    stored = gallery.where(F.col("user_key").isNotNull()).select("user_key").distinct().withColumn("_stored", F.lit(True))
    base = enrol.join(stored, "user_key", "left")
    candidates = base.where(F.col("user_key").isNotNull() & ~invalid_vector(F.col("vector")) & F.col("_stored").isNull())
    firsts = candidates.groupBy("user_key").agg(
        F.min(F.struct("captured_at", "capture_id")).getField("capture_id").alias("_first")
    )
    out = base.join(firsts, "user_key", "left")
    outcome = (
        F.when(F.col("user_key").isNull(), "no_key")
        .when(invalid_vector(F.col("vector")), "invalid_vector")
        .when(F.col("_stored").isNotNull(), "key_exists")
        .when(F.col("capture_id") == F.col("_first"), "enrolled")
        .otherwise("key_exists")
    )
    n = norm(F.col("vector"))
    return out.withColumn("outcome", outcome).withColumn(
        "stored_norm", F.when(F.col("outcome") == "enrolled", F.when(n == 0, 0.0).otherwise(1.0))
    ).drop("_stored", "_first")


def face_enroll_merge(captures: DataFrame, gallery: DataFrame) -> DataFrame:
    return enrolment_outcomes(captures, gallery).select("capture_id", "user_key", "outcome", "stored_norm")


def new_gallery_rows(captures: DataFrame, gallery: DataFrame) -> DataFrame:
    """Gallery rows to append for the enrolled captures: normalized vectors with new ids.

    New ids lie above the gallery's largest id and may leave gaps, so no task has to number all of them.
    """
    enrolled = enrolment_outcomes(captures, gallery).where(F.col("outcome") == "enrolled").dropDuplicates(["user_key"])
    top = gallery.agg(F.coalesce(F.max("vector_id"), F.lit(0)).alias("_top"))
    ranked = enrolled.crossJoin(top).withColumn("_i", F.monotonically_increasing_id() + 1)
    normed = l2_normalize(ranked, "vector")
    return normed.select(
        (F.col("_top") + F.col("_i")).cast("bigint").alias("vector_id"),
        "user_key",
        "vector",
        F.col("captured_at").alias("enrolled_at"),
    )
