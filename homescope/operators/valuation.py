"""Portfolio valuation: rates, projections, yield, risk, demand and outlook per listing.

All of it is column arithmetic on each row (one narrow stage, no shuffle), so
it also runs unchanged on a streaming frame. ``portfolio_valuation`` adds one
grouped aggregate and an exact median.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.functions.columns import clamp, finite, is_finite, round_even
from homescope.functions.quantiles import exact_quantiles

KEY = "dataset_id"
YEARS = (1, 3, 5, 10)

# Base yearly rates in percent: value growth, gross rent and upkeep.
BASE_GROWTH, BASE_RENT, BASE_UPKEEP = 3.0, 5.0, 1.5
# Default construction year and zone when the listing gives none.
DEFAULT_YEAR, DEFAULT_ZONE = 2000, 3
# Price bands for demand: below the first is high demand, above the second low.
CHEAP_PRICE, DEAR_PRICE = 150000.0, 600000.0


def with_rates(df: DataFrame, price: str = "price", as_of_year: int = 2025) -> DataFrame:
    """Adds ``_P`` (price), ``age``, ``growth_pct``, ``rent_pct``, ``upkeep_pct``,
    ``_zone`` to rows with a finite price."""
    year = F.coalesce(F.col("year_built"), F.lit(DEFAULT_YEAR)).cast("bigint")
    zone = F.coalesce(F.col("zone_id"), F.lit(DEFAULT_ZONE)).cast("bigint")
    rows = df.where(is_finite(price)).withColumn("_P", finite(price))
    rows = rows.withColumn("_zone", zone).withColumn("age", (F.lit(as_of_year) - year).cast("bigint"))
    z, age = F.col("_zone"), F.col("age")
    growth = (
        F.lit(BASE_GROWTH)
        + F.when(z == 1, 1.5).when(z == 5, -1.0).otherwise(0.0)
        + F.when(age < 5, 0.5).when(age > 30, -0.5).otherwise(0.0)
    )
    rent = F.lit(BASE_RENT) + F.when(z == 1, 1.0).when(z == 5, -1.0).otherwise(0.0) + F.when(age > 30, -0.5).otherwise(0.0)
    upkeep = F.when(age > 30, 2.5).otherwise(BASE_UPKEEP)
    return rows.withColumn("growth_pct", growth).withColumn("rent_pct", rent).withColumn("upkeep_pct", upkeep)


def market_rates(listings: DataFrame, as_of_year: int = 2025) -> DataFrame:
    r = with_rates(listings.select("row_id", "price", "year_built", "zone_id"), as_of_year=as_of_year)
    return r.select("row_id", "age", "growth_pct", "rent_pct", "upkeep_pct")


def projected_value(years: int) -> Column:
    return F.col("_P") * F.pow(F.lit(1.0) + F.col("growth_pct") / 100.0, F.lit(float(years)))


def appreciation(listings: DataFrame, as_of_year: int = 2025, years=YEARS) -> DataFrame:
    r = with_rates(listings.select("row_id", "price", "year_built", "zone_id"), as_of_year=as_of_year)
    per = r.select(
        "row_id", "_P", "growth_pct",
        F.explode(F.array(*[F.lit(int(n)) for n in years])).alias("years"),
    )
    value = F.col("_P") * F.pow(F.lit(1.0) + F.col("growth_pct") / 100.0, F.col("years").cast("double"))
    return per.select(
        "row_id",
        F.col("years").cast("int"),
        round_even(value, 2).alias("value"),
        round_even(value - F.col("_P"), 2).alias("gain"),
    )


def maintenance_cost(listings: DataFrame, as_of_year: int = 2025) -> DataFrame:
    r = with_rates(listings.select("row_id", "price", "year_built", "zone_id"), as_of_year=as_of_year)
    annual = F.col("_P") * F.col("upkeep_pct") / 100.0
    return r.select(
        "row_id",
        round_even(annual, 2).alias("annual"),
        round_even(annual / 12.0, 2).alias("monthly"),
        round_even("upkeep_pct", 2).alias("pct"),
    )


def yield_columns(p: Column) -> dict[str, Column]:
    """Unrounded rental figures for price ``p`` on rows carrying the rate columns."""
    annual_rent = p * F.col("rent_pct") / 100.0
    expenses = p * F.col("upkeep_pct") / 100.0
    net = annual_rent - expenses
    roi = F.when(p <= 0, F.lit(0.0)).otherwise(net * 100.0 / p)
    payback = F.when(net <= 0, F.lit(999.0)).otherwise(p / net)
    return {
        "annual_rent": annual_rent,
        "expenses": expenses,
        "net": net,
        "roi": roi,
        "payback": payback,
    }


def rental_yield(listings: DataFrame, as_of_year: int = 2025) -> DataFrame:
    r = with_rates(listings.select("row_id", "price", "year_built", "zone_id"), as_of_year=as_of_year)
    y = yield_columns(F.col("_P"))
    return r.select(
        "row_id",
        round_even(y["annual_rent"] / 12.0, 2).alias("monthly_rent"),
        round_even(y["annual_rent"], 2).alias("annual_rent"),
        round_even(y["expenses"], 2).alias("expenses"),
        round_even(y["net"], 2).alias("net"),
        round_even(y["roi"], 2).alias("roi"),
        round_even(y["payback"], 1).alias("payback"),
    )


def risk_columns() -> tuple[Column, Column, Column]:
    """Risk score (int 10-90), level and factor list from ``_zone`` and ``age``."""
    z, age = F.col("_zone"), F.col("age")
    raw = (
        F.lit(50)
        + F.when(z == 1, -20).when(z == 5, 20).otherwise(0)
        + F.when(age < 10, -10).when(age > 30, 10).otherwise(0)
    )
    risk = F.least(F.greatest(raw, F.lit(10)), F.lit(90)).cast("int")
    level = F.when(risk <= 33, "low").when(risk <= 66, "medium").otherwise("high")

    def factor(name, impact):
        return F.struct(F.lit(name).alias("factor"), F.lit(impact).alias("impact"))

    found = F.array_compact(
        F.array(
            F.when(z == 1, factor("location", "positive")).when(z == 5, factor("location", "negative")),
            F.when(age < 10, factor("age", "positive")).when(age > 30, factor("age", "negative")),
        )
    )
    factors = F.when(F.size(found) == 0, F.array(factor("market", "neutral"))).otherwise(found)
    return risk, level, factors


def investment_risk(listings: DataFrame, as_of_year: int = 2025) -> DataFrame:
    r = with_rates(listings.select("row_id", "price", "year_built", "zone_id"), as_of_year=as_of_year)
    risk, level, factors = risk_columns()
    return r.select("row_id", risk.alias("risk"), level.alias("level"), factors.alias("factors"))


def demand_columns(p: Column) -> tuple[Column, Column, Column, Column]:
    demand = F.when(p < CHEAP_PRICE, 80).when(p > DEAR_PRICE, 30).otherwise(50).cast("int")
    level = F.when(p < CHEAP_PRICE, "high").when(p > DEAR_PRICE, "low").otherwise("medium")
    dmin = F.when(p < CHEAP_PRICE, 45).when(p > DEAR_PRICE, 120).otherwise(90).cast("int")
    dmax = F.when(p < CHEAP_PRICE, 75).when(p > DEAR_PRICE, 180).otherwise(120).cast("int")
    return demand, level, dmin, dmax


def time_to_sell(listings: DataFrame) -> DataFrame:
    rows = listings.select("row_id", finite("price").alias("_P")).where(F.col("_P").isNotNull())
    demand, level, dmin, dmax = demand_columns(F.col("_P"))
    return rows.select(
        "row_id", demand.alias("demand"), level.alias("level"), dmin.alias("days_min"), dmax.alias("days_max")
    )


def outlook_columns(r2) -> tuple[Column, Column, Column]:
    z, age = F.col("_zone"), F.col("age")
    trend = F.when(z == 1, "up").when((z == 5) & (age > 20), "down").otherwise("stable")
    life = F.greatest(F.lit(10), F.lit(80) - age).cast("bigint")
    r2c = r2 if isinstance(r2, Column) else F.lit(float(r2))
    confidence = round_even(clamp(r2c * 100.0 + 10.0, 60.0, 98.0), 1)
    return trend, life, confidence


def price_outlook(listings: DataFrame, r2: float = 0.8, as_of_year: int = 2025) -> DataFrame:
    r = with_rates(listings.select("row_id", "price", "year_built", "zone_id"), as_of_year=as_of_year)
    trend, life, confidence = outlook_columns(r2)
    return r.select("row_id", trend.alias("trend"), life.alias("life"), confidence.alias("confidence"))


def portfolio_valuation(listings: DataFrame, as_of_year: int = 2025) -> DataFrame:
    """Per dataset at asking prices: totals, ten-year value, mean ROI, median payback, high-risk count."""
    r = with_rates(listings.select(KEY, "price", "year_built", "zone_id"), as_of_year=as_of_year)
    y = yield_columns(F.col("_P"))
    _, level, _ = risk_columns()
    rows = r.select(
        KEY, "_P", projected_value(10).alias("_v10"), y["roi"].alias("_roi"), y["payback"].alias("_pb"),
        level.alias("_level"),
    )
    agg = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_P").alias("_tv"),
        F.sum("_v10").alias("_v10"),
        F.avg("_roi").alias("_roi"),
        F.count_if(F.col("_level") == "high").alias("high_risk"),
    )
    med = exact_quantiles(rows, [KEY], "_pb", [0.5], ["_med"])
    return agg.join(med, KEY, "left").select(
        F.col(KEY).cast("bigint"),
        F.col("n").cast("bigint"),
        round_even("_tv", 2).alias("total_value"),
        round_even("_v10", 2).alias("value_10y"),
        round_even("_roi", 2).alias("mean_roi"),
        round_even("_med", 2).alias("median_payback"),
        F.col("high_risk").cast("bigint"),
    )


def appraise(predicted: DataFrame, listings: DataFrame, r2: float | None, as_of_year: int = 2025) -> DataFrame:
    """Valuation figures for every predicted listing, with the predicted price in place of price.

    ``predicted``: row_id, predicted. ``r2`` is the model's test R² (0.8 when unknown).
    """
    rows = predicted.join(listings.select("row_id", "year_built", "zone_id"), "row_id")
    return appraised(rows, "row_id", F.lit(0.8 if r2 is None else float(r2)), as_of_year)


def appraised(rows: DataFrame, key: str, r2: Column, as_of_year: int = 2025) -> DataFrame:
    """``key`` and the valuation figures of rows with ``predicted``, ``year_built`` and ``zone_id``."""
    r = with_rates(rows, price="predicted", as_of_year=as_of_year)
    y = yield_columns(F.col("_P"))
    risk, _, _ = risk_columns()
    demand, _, _, _ = demand_columns(F.col("_P"))
    trend, _, confidence = outlook_columns(r2)
    return r.select(
        key,
        "predicted",
        "growth_pct",
        round_even(projected_value(10), 2).alias("value_10y"),
        round_even(y["roi"], 2).alias("roi"),
        round_even(y["payback"], 1).alias("payback"),
        risk.alias("risk"),
        demand.alias("demand"),
        trend.alias("trend"),
        confidence.alias("confidence"),
    )
