"""The listings most like the home in an appraisal request.

Requests and listings of a zone and number of rooms are put in one order by area. A request's
nearest listings then have the places just before and after its own, so it is joined to a few places
and never to all listings of its zone. Places are counted in buckets of the order: no task sorts a
whole zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homescope.functions.columns import finite
from homescope.functions.ranks import in_buckets
from homescope.operators.runs import json_number, json_object

ALIKE = ["zone_id", "rooms"]


def _wanted(requests: DataFrame) -> DataFrame:
    """``request_id``, ``area``, ``zone_id`` and ``rooms`` of requests that give all three as numbers."""
    inputs = json_object("inputs")
    number = lambda name: json_number(inputs[name]).alias(name)
    return requests.select("request_id", number("area"), *map(number, ALIKE)).where("area > 0").dropna()


def _candidates(listings: DataFrame, most: int) -> DataFrame:
    """Each different listing once; of those with the same zone, rooms and area, the first ``most``."""
    priced = listings.where((finite("price") > 0) & (finite("area") > 0)).dropna(subset=ALIKE)
    once = priced.groupBy([c for c in listings.columns if c != "row_id"]).agg(F.min("row_id").alias("row_id"))
    same = Window.partitionBy(*ALIKE, "area").orderBy("row_id")
    rows = once.select(*[F.col(c).cast("double") for c in ALIKE], "area", "row_id", "price")
    return rows.withColumn("turn", F.row_number().over(same)).where(F.col("turn") <= most).drop("turn")


def _placed(candidates: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows of both with ``place``: how many candidates of their zone and rooms come before them,
    by area and then ``row_id``. A request comes before the candidates of its area."""
    empty = F.lit(None)
    both = candidates.withColumn("request_id", empty.cast("long")).withColumn("counts", F.lit(1)).unionByName(
        wanted.withColumns({"row_id": empty.cast("long"), "price": empty.cast("double"), "counts": F.lit(0)})
    )
    rows = in_buckets(both, ALIKE, "area")
    in_order = Window.partitionBy(*ALIKE).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    starts = rows.groupBy(*ALIKE, "_b").agg(F.sum("counts").alias("n")).withColumn("start", F.sum("n").over(in_order) - F.col("n"))
    within = Window.partitionBy(*ALIKE, "_b").orderBy("area", "counts", "row_id").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(starts, [*ALIKE, "_b"]).withColumn("place", F.col("start") + F.sum("counts").over(within) - F.col("counts"))


def comparable_listings(requests: DataFrame, listings: DataFrame, most: int = 5) -> DataFrame:
    """Per request up to ``most`` listings of its zone and rooms by nearness of area, and the price that
    their median price per area gives the home.

    Listings need a finite price and area above 0; those equal in all but ``row_id`` count once.
    Equally near ones rank by ``row_id``. Requests without a readable area above 0, rooms and zone
    have no rows.
    """
    placed = _placed(_candidates(listings, most), _wanted(requests))
    asked = placed.where("counts = 0").select("request_id", *ALIKE, F.col("area").alias("own"), "place")
    # Up to ``most`` listings share an area and the last of them may not be the first by row_id, so
    # more places before the request are looked at than after it.
    asked = asked.withColumn("place", F.explode(F.sequence(F.col("place") - (2 * most - 1), F.col("place") + most - 1)))
    near = asked.join(placed.where("counts = 1").select(*ALIKE, "place", "row_id", "price", "area"), [*ALIKE, "place"])
    nearness: Column = F.abs(F.col("area") - F.col("own"))
    kept = near.withColumn("rank", F.row_number().over(Window.partitionBy("request_id").orderBy(nearness, "row_id"))).where(F.col("rank") <= most)
    middle = F.percentile(F.col("price") / F.col("area"), F.lit(0.5)).over(Window.partitionBy("request_id"))
    return kept.select("request_id", F.col("rank").cast("int"), "row_id", "price", "area", (F.col("own") * middle).alias("estimate"))
