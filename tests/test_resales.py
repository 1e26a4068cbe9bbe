"""The price index of properties listed more than once."""

import math

import pytest

from homescope.operators import resales

COLUMNS = "listing_ref string, listed_on string, price double"


def index(spark, rows):
    return {r["year"]: (r["n_pairs"], r["index"]) for r in resales.repeat_sales_index(spark.createDataFrame(rows, COLUMNS)).collect()}


def test_index_follows_prices_whatever_homes_are_listed(spark):
    # Made-up listings: every price is the home's own level times the year's.
    level = {2018: 1.0, 2019: 1.1, 2021: 1.5}
    homes = {"a": (100.0, [2018, 2019]), "b": (900.0, [2019, 2021]), "c": (50.0, [2018, 2021]), "d": (7.0, [2021])}
    rows = [(ref, f"{year}-03-01", base * level[year]) for ref, (base, years) in homes.items() for year in years]
    odd = [("a", "2018-03-01", None), ("a", "2018-03-01", math.nan), (None, "2019-01-01", 5.0), ("b", "soon", 1.0), ("d", "2018-01-01", 7000.0)]
    found = index(spark, rows + rows[:2] + odd)
    assert {y: n for y, (n, _) in found.items()} == {2018: 0, 2019: 1, 2021: 2}
    assert all(found[y][1] == pytest.approx(100 * level[y]) for y in level)


def test_pairs_of_the_same_years_share_their_mean_rise(spark):
    # Made-up listings, with two years that nothing links to the first.
    rows = [("a", "2018-01-01", 1.0), ("a", "2019-01-01", 2.0), ("b", "2018-01-01", 1.0), ("b", "2019-01-01", 8.0), ("c", "2020-01-01", 1.0), ("c", "2021-01-01", 1.0)]
    found = index(spark, rows)
    assert found[2019] == (2, pytest.approx(400.0)) and found[2020] == (0, None) and found[2021] == (1, None)


def test_without_repeated_listings_there_is_no_index(spark):
    assert index(spark, [("a", "2018-01-01", 1.0)]) == {}
