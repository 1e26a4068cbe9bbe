"""Requests valued by the models of the runs they name, and models chosen for each dataset.

All listings, runs and requests here are made up for the tests.
"""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from homescope.operators import  valuation


@pytest.fixture(scope="module")
def homes(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(240):
        area, rooms, key = float(rng.integers(30, 200)), int(rng.integers(1, 6)), 1 + i % 2
        price = 1000 * area + 5000 * rooms if i % 40 else None
        rows.append((i, key, price, area, rooms, 1, 1950 + i % 70, 1 + i % 5, 1 + i % 4, i % 3 == 0, None, ("flat", "house", None)[i % 3]))
    rows += [(1000 + i, 3, 1e200 * (i + 1), 50.0, 2, 1, 2000, 1, 1, True, True, "flat") for i in range(10)]
    return spark.createDataFrame(
        rows, "row_id long, dataset_id long, price double, area double, rooms long, baths long, year_built long, zone_id long, condition long, garage boolean, pool boolean, category string"
    ).persist()


def run(name, dataset=1, features=("area", "rooms", "category"), kind="forest", target="price", status="completed", metrics='{"r2_score": 0.5}', importance='[{"feature": "area", "importance": 0.7}]'):
    config = json.dumps({"dataset_id": str(dataset), "features": features, "kind": kind, "target": target})
    return name, status, config, metrics, importance


RUNS = [
    run("forest"), run("network", 2, ("area", "rooms"), "network", metrics="{", importance=None),
    run("failed", status="error"), run("other target", target="rooms"), run("own price", features=("area", "price")), run("empty dataset", 9),
    ("broken", "completed", '{"dataset_id": 1, "fea', "{}", None),
]
GOOD = '{"area": "90", "rooms": 3, "zone_id": 1, "year_built": 1980, "garage": "three"}'
REQUESTS = [
    ("forest", GOOD, "valued"), ("network", GOOD, "valued"), ("forest", '{"rooms": null}', "valued"), ("forest", '{"area": "large"}', "bad_input"),
    ("forest", "[1]", "bad_input"), ("forest", '{"area": 9', "bad_input"), ("nobody", GOOD, "unknown_run"),
    *[(r[0], GOOD, "no_model") for r in RUNS[2:]],
]


@pytest.fixture(scope="module")
def tables(spark):
    requests = spark.createDataFrame([(i, r, text) for i, (r, text, _) in enumerate(REQUESTS)], "request_id long, run_id string, inputs string")
    return requests, spark.createDataFrame(RUNS, "run_id string, status string, config string, metrics string, importance string")


def test_valuation_takes_the_defaults_for_missing_zone_and_year(spark):
    rows = spark.createDataFrame([(1, 1000.0, None, None)], "id long, predicted double, year_built double, zone_id double")
    r = valuation.appraised(rows, "id", F.lit(0.8)).first()
    assert (r.growth_pct, r.risk, r.trend, r.confidence) == (3.0, 50, "stable", 90.0)
