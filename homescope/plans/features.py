"""Browsing, feature-preparation and cleaning jobs over the stored listings.

Jobs that look at one dataset take its id; the default is the largest feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homescope.operators import features
from homescope.sources.cleaned import write_cleaned
from homescope.sources.tables import listings, read_table

DEFAULT_DATASET = 7


def search_listings(spark: SparkSession, root: str, dataset_id: int = DEFAULT_DATASET, text: str = "Terrace") -> DataFrame:
    return features.search_rows(listings(spark, root), dataset_id, text)


def preview_page(spark: SparkSession, root: str, dataset_id: int = DEFAULT_DATASET, page: int = 1, size: int = 20) -> DataFrame:
    return features.preview_page(listings(spark, root), dataset_id, page, size)


def sample_points(spark: SparkSession, root: str, dataset_id: int = DEFAULT_DATASET, n: int = 500, seed: int = 42) -> DataFrame:
    return features.sample_points(listings(spark, root), dataset_id, n, seed)


def bubble_points(spark: SparkSession, root: str, dataset_id: int = DEFAULT_DATASET, n: int = 200, seed: int = 42) -> DataFrame:
    return features.bubble_points(listings(spark, root), dataset_id, n, seed)


def min_max_scale(spark: SparkSession, root: str) -> DataFrame:
    return features.min_max_scale(listings(spark, root))


def iqr_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    return features.iqr_outlier_flags(listings(spark, root))


def impute_features(spark: SparkSession, root: str) -> DataFrame:
    return features.impute_features(listings(spark, root))


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    return features.one_hot_encode(listings(spark, root))


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    return features.label_encode(listings(spark, root))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return features.standardize_features(listings(spark, root))


def infer_task(spark: SparkSession, root: str) -> DataFrame:
    return features.infer_task(listings(spark, root))


def train_test_split(
    spark: SparkSession, root: str, dataset_id: int = DEFAULT_DATASET, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    return features.train_test_split(listings(spark, root), dataset_id, test_share, seed)


def clean_datasets(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The cleaning report per dataset. The cleaned copies and their registry rows are added to ``store``."""
    return write_cleaned(listings(spark, root), read_table(spark, root, "datasets"), store).drop("new_dataset_id")
