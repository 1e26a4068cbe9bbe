"""What several listings of the same property tell: lost portal references and a price index."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from homescope.functions.columns import finite
from homescope.operators.profile import listing_year
from homescope.session import sized

MEASURES = ["area", "rooms", "baths", "year_built", "zone_id"]


@F.arrow_udf(StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Text in Unicode's composed form, so that an accented letter has one spelling."""
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def recover_listing_refs(listings: DataFrame) -> DataFrame:
    """References for listings without one, from listings of the same property in any dataset.

    Listings show the same property if their measures and their district's name agree; one that
    lacks any of these matches nothing. ``n_refs`` counts the different references found, and
    ``listing_ref`` is the one found if there is no other.
    """
    names = sized(listings.select("district").distinct().where("district is not null").select("district", F.lower(F.trim(composed("district"))).alias("place")))
    known = F.lit(True)
    for c in MEASURES:
        known = known & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    match = [*MEASURES, "place"]
    placed = listings.where(known & F.col("listing_ref").isNotNull()).join(names, "district")
    refs = placed.groupBy(*match).agg(F.count_distinct("listing_ref").alias("n_refs"), F.min("listing_ref").alias("ref"))
    lost = listings.where(F.col("listing_ref").isNull()).select("row_id", "district", *MEASURES).join(names, "district", "left")
    return lost.join(refs, match, "left").select(
        F.col("row_id").cast("bigint"),
        F.coalesce("n_refs", F.lit(0)).cast("bigint").alias("n_refs"),
        F.when(F.col("n_refs") == 1, F.col("ref")).alias("listing_ref"),
    )


def year_values(steps: list[tuple[int, int, int, float]]) -> dict[int, float]:
    """Log price levels of years by least squares over (year before, year, pairs, summed rise).

    The first year has the value 0. Years that no chain of steps links to it have none.
    """
    linked, grown = {min(s[0] for s in steps)}, True
    while grown:
        new = {y for s in steps if linked & {s[0], s[1]} for y in s[:2]} - linked
        linked, grown = linked | new, bool(new)
    first, *free = sorted(linked)
    column = {year: i for i, year in enumerate(free)}
    used = [s for s in steps if s[0] in linked]
    design, rise = np.zeros((len(used), len(free))), np.zeros(len(used))
    for row, (before, year, n, total) in enumerate(used):
        weight = math.sqrt(n)
        design[row, column[year]] = weight
        if before != first:
            design[row, column[before]] = -weight
        rise[row] = total / n * weight
    return {first: 0.0} | dict(zip(free, np.linalg.lstsq(design, rise)[0].tolist()))


def repeat_sales_index(listings: DataFrame) -> DataFrame:
    """Yearly price index from properties listed in more than one year; the first year is 100.

    A property's level in a year is the mean log of its distinct prices. Rises between its
    successive years beyond a factor of ten are typing errors and left out. Spark sums the rises
    by pair of years; only these sums, few at any number of listings, reach the driver.
    """
    priced = listings.select("listing_ref", listing_year("listed_on").cast("int").alias("year"), finite("price").alias("price"))
    levels = (
        priced.where("listing_ref is not null and year is not null and price > 0")
        .distinct()
        .groupBy("listing_ref", "year")
        .agg(F.avg(F.log("price")).alias("level"))
    )
    in_order = Window.partitionBy("listing_ref").orderBy("year")
    rises = levels.select(
        F.lag("year").over(in_order).alias("before"), "year", (F.col("level") - F.lag("level").over(in_order)).alias("rise")
    ).where(F.abs("rise") <= math.log(10))
    steps = [tuple(r) for r in rises.groupBy("before", "year").agg(F.count("*"), F.sum("rise")).collect()]
    values = year_values(steps) if steps else {}
    rows = [
        (year, sum(s[2] for s in steps if s[1] == year), 100 * math.exp(values[year]) if year in values else None)
        for year in sorted({y for s in steps for y in s[:2]})
    ]
    return listings.sparkSession.createDataFrame(rows, "year int, n_pairs bigint, index double")
