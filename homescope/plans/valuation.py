"""Valuation jobs at asking prices over the stored listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homescope.operators import comparables, valuation
from homescope.sources.tables import listings, read_table


def market_rates(spark: SparkSession, root: str, as_of_year: int = 2025) -> DataFrame:
    return valuation.market_rates(listings(spark, root), as_of_year)


def appreciation(spark: SparkSession, root: str, as_of_year: int = 2025) -> DataFrame:
    return valuation.appreciation(listings(spark, root), as_of_year)


def maintenance_cost(spark: SparkSession, root: str, as_of_year: int = 2025) -> DataFrame:
    return valuation.maintenance_cost(listings(spark, root), as_of_year)


def rental_yield(spark: SparkSession, root: str, as_of_year: int = 2025) -> DataFrame:
    return valuation.rental_yield(listings(spark, root), as_of_year)


def investment_risk(spark: SparkSession, root: str, as_of_year: int = 2025) -> DataFrame:
    return valuation.investment_risk(listings(spark, root), as_of_year)


def time_to_sell(spark: SparkSession, root: str) -> DataFrame:
    return valuation.time_to_sell(listings(spark, root))


def price_outlook(spark: SparkSession, root: str, r2: float = 0.8, as_of_year: int = 2025) -> DataFrame:
    return valuation.price_outlook(listings(spark, root), r2, as_of_year)


def portfolio_valuation(spark: SparkSession, root: str, as_of_year: int = 2025) -> DataFrame:
    return valuation.portfolio_valuation(listings(spark, root), as_of_year)


def comparable_listings(spark: SparkSession, root: str) -> DataFrame:
    return comparables.comparable_listings(read_table(spark, root, "appraisal_requests"), listings(spark, root))
