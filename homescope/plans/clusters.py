"""Per-dataset k-means jobs over the stored listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homescope.operators import clustering
from homescope.sources.tables import listings


def _model(spark: SparkSession, root: str, k: int, seed: int):
    return clustering.cluster_model(listings(spark, root), k, seed=seed)


def cluster_assign(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    labels, _, _ = _model(spark, root, k, seed)
    return labels.select("row_id", "cluster")


def cluster_profile(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    labels, _, scale = _model(spark, root, k, seed)
    return clustering.profile_from(listings(spark, root), labels, scale)


def cluster_centroids(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    _, centres, scale = _model(spark, root, k, seed)
    return clustering.centroids_from(centres, scale)


def cluster_quality(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return clustering.cluster_quality(listings(spark, root), seed=seed)
