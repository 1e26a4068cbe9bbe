"""Statistics, samples, groups and anomalies recomputed with pandas."""

import json
import statistics

import numpy as np
import pandas as pd
import pytest

from homescope.operators import clustering, isolation
from homescope.plans import evaluation, features
from homescope.sources.tables import listings

COLUMNS = ["price", "area", "rooms", "baths", "year_built", "zone_id", "condition"]


@pytest.fixture(scope="module")
def homes(odd):
    return pd.read_parquet(f"{odd}/listings.parquet")


@pytest.fixture(scope="module")
def numbers(homes):
    """The numeric columns with NaN for all that is not finite."""
    found = homes[COLUMNS].astype(float)
    return found.where(np.isfinite(found)).assign(dataset_id=homes.dataset_id, row_id=homes.row_id)


def correlation(a, b):
    both = a.notna() & b.notna()
    a, b = a[both], b[both]
    return 0.0 if len(a) < 2 or a.nunique() < 2 or b.nunique() < 2 else float(np.corrcoef(a, b)[0, 1])


def usable(frame):
    return [c for c in COLUMNS if frame[c].nunique() >= 2 and frame[c].std() > 1e-9]


def test_residual_quantiles(spark, odd):
    log = pd.read_parquet(f"{odd}/run_predictions.parquet")
    log = log[(log.task == "regression") & (log.split == "test") & log.predicted.notna()].drop(columns="logged_at").drop_duplicates()
    places = (np.arange(1, 101) - 0.5) / 100
    want = {}
    for run, frame in log.groupby("run_id"):
        residual = frame.actual - frame.predicted
        if len(residual) > 1 and residual.std() > 0:
            want[run] = np.quantile((residual - residual.mean()) / residual.std(), places)
    got = evaluation.residual_qq(spark, odd).toPandas().sort_values(["run_id", "i"])
    assert set(got.run_id) == set(want)
    for run, frame in got.groupby("run_id"):
        assert list(frame.i) == list(range(1, 101)) and np.allclose(frame.observed, want[run], atol=1e-8)
        assert np.allclose(frame.theoretical, [statistics.NormalDist().inv_cdf(p) for p in places], atol=1e-6)


def test_samples_are_distinct_eligible_listings(spark, odd, numbers):
    own = numbers[numbers.dataset_id == 7].set_index("row_id")
    points, bubbles = (job(spark, odd).toPandas() for job in (features.sample_points, features.bubble_points))
    for found, needed, most in ((points, ["area", "price", "rooms"], 500), (bubbles, ["area", "price", "rooms", "zone_id"], 200)):
        eligible = own.dropna(subset=needed)
        assert found.row_id.is_unique and len(found) == min(most, len(eligible)) and found.row_id.isin(eligible.index).all()
        assert np.array_equal(found.iloc[:, 1], own.loc[found.row_id, "area"]) and np.array_equal(found.iloc[:, 2], own.loc[found.row_id, "price"])
    size = own.loc[bubbles.row_id, "rooms"].to_numpy()
    span = size.max() - size.min()
    assert np.array_equal(bubbles.z, np.floor(100 + (size - size.min()) / span * 900) if span else np.full(len(size), 100))


def test_clusters_are_nearest_centres_and_described_by_their_listings(spark, odd, numbers):
    rows = listings(spark, odd)
    labels, centres, scale = clustering.cluster_model(rows, 4)
    found = labels.toPandas().merge(numbers, on=["row_id", "dataset_id"])
    middles = centres.toPandas()
    shown = {(r.dataset_id, r.cluster, r.feature): r.centre for r in clustering.centroids_from(centres, scale).collect()}
    described = {(r.dataset_id, r.cluster, r.feature): r for r in clustering.profile_from(rows, labels, scale).collect()}
    for key, frame in found.groupby("dataset_id"):
        columns = usable(frame)
        filled = frame[columns].fillna(frame[columns].mean())
        x = ((filled - filled.mean()) / filled.std(ddof=0)).to_numpy()
        own = middles[middles.dataset_id == key].pivot(index="cluster", columns="pos", values="centre")
        distance = ((x[:, None] - own.to_numpy()[None]) ** 2).sum(axis=2)
        chosen = distance[np.arange(len(x)), own.index.get_indexer(frame.cluster)]
        assert (chosen <= distance.min(axis=1) + 1e-6).all()
        for cluster, members in frame.groupby("cluster"):
            for c in columns[:5]:
                assert abs(shown[key, cluster, c] - filled.loc[members.index, c].mean()) <= 0.006 + 1e-9 * abs(shown[key, cluster, c])
                r = described[key, cluster, c]
                want = [members[c].mean(), members[c].min(), members[c].max()]
                assert r["size"] == len(members) and np.allclose([r["mean"], r["min"], r["max"]], np.nan_to_num(want), atol=0.006)


def test_cluster_quality_matches_all_pairs_of_rows(spark):
    rng = np.random.default_rng(1)
    # Made-up listings: dataset 1 has three groups, dataset 2 only three different points.
    near = [(i, 1, float(100 * (i % 3) + rng.normal()), float(50 * (i % 3) + rng.normal())) for i in range(90)]
    rows = spark.createDataFrame([*near, *[(100 + i, 2, float(i % 3), float(i % 2)) for i in range(4)]], "row_id long, dataset_id long, price double, area double")
    rows = rows.selectExpr("*", *[f"1 as {c}" for c in COLUMNS[2:]])
    got = {(r.dataset_id, r.k): r for r in clustering.cluster_quality(rows, (2, 3, 4)).collect()}
    assert [k for k, r in got.items() if r.best and k[0] == 1] == [(1, 3)]
    assert max(k for key, k in got if key == 2) == rows.where("dataset_id = 2").select("price", "area").distinct().count()
    x = np.array(near)[:, 2:]
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    distance = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    for k in (2, 3, 4):
        labels, _, _ = clustering.cluster_model(rows.where("dataset_id = 1"), k)
        own = labels.toPandas().set_index("row_id").cluster.loc[range(90)].to_numpy()
        scores = []
        for i, c in enumerate(own):
            others = [distance[i, own == d].mean() for d in set(own) - {c}]
            if (own == c).sum() > 1:
                a, b = distance[i, own == c].sum() / ((own == c).sum() - 1), min(others)
                scores.append((b - a) / max(a, b))
            else:
                scores.append(0.0)
        cost = sum(((x[own == c] - x[own == c].mean(axis=0)) ** 2).sum() for c in set(own))
        r = got[1, k]
        assert (r.n, r.n_features) == (90, 2) and np.allclose([r.cost, r.explained, r.separation], [cost, 1 - cost / 180, np.mean(scores)], atol=1e-8)


def test_anomalies_follow_from_scores_and_prices(spark, odd, numbers, homes):
    rows = listings(spark, odd)
    # Made-up scores: every seventh listing is flagged.
    scores = rows.selectExpr("row_id", "dataset_id", "double(row_id % 13) / 100 as score", "row_id % 7 = 0 as flagged")
    known = numbers.assign(score=numbers.row_id % 13 / 100, flagged=numbers.row_id % 7 == 0)
    groups = known.groupby("dataset_id").price
    z = (known.price - groups.transform("mean")) / groups.transform("std")
    known["kind"] = np.where(known.flagged & (z < -0.5), "bargain", np.where(known.flagged & (z > 0.5), "overpriced", "normal"))
    listed = known[known.kind != "normal"]
    got = {r.row_id: r for r in isolation.price_anomalies(rows, scores).collect()}
    assert {k: r.kind for k, r in got.items()} == dict(zip(listed.row_id, listed.kind))
    for r in listed.itertuples():
        assert abs(got[r.row_id].price - r.price) < 0.0051 and got[r.row_id].rooms == (0 if np.isnan(r.rooms) else r.rooms)
    counts = known.groupby(["dataset_id", "kind"]).size()
    for r in isolation.anomaly_summary(rows, scores).collect():
        assert r.n == counts.get((r.dataset_id, r.kind), 0) and abs(r.pct - 100 * r.n / counts[r.dataset_id].sum()) < 0.051
    top = listed.sort_values(["score", "row_id"]).groupby(["dataset_id", "kind"]).head(10)
    ranks = top.groupby(["dataset_id", "kind"]).cumcount() + 1
    found = {(r.dataset_id, r.kind, r["rank"], r.row_id) for r in isolation.top_anomalies(rows, scores).collect()}
    assert found == set(zip(top.dataset_id, top.kind, ranks, top.row_id))


def test_forests_go_only_to_the_rows_of_their_dataset(spark, monkeypatch):
    # Made-up listings: 40 datasets, each with one home far from the others.
    rng = np.random.default_rng(5)
    rows = [(100 * d + i, d, *map(float, rng.normal(size=5) + (60 if i == 7 else 0))) for d in range(40) for i in range(100)]
    rows = spark.createDataFrame(rows, "row_id long, dataset_id long, price double, area double, rooms double, baths double, year_built double")
    sent = []
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(value))
    monkeypatch.setattr(isolation, "ROWS_IN_PART", 30, raising=False)
    got = isolation.anomaly_scores(rows).toPandas()
    assert not sent and len(got) == got.row_id.nunique() == 4000
    assert (got.loc[got.groupby("dataset_id").score.idxmin()].row_id % 100 == 7).all()
    assert got.groupby("dataset_id").flagged.sum().eq(5).all()


def test_clusters_do_not_depend_on_where_a_dataset_is_learned(spark):
    # Made-up points in four loose groups for each of two datasets.
    rng = np.random.default_rng(8)
    rows = [(1000 * d + i, d, [float(v) for v in rng.normal(size=3) + 4 * (i % 4)]) for d in (1, 2) for i in range(300)]
    rows = spark.createDataFrame(rows, "row_id long, dataset_id long, x array<double>")
    here, spread, mixed = (clustering.fit(rows.where(which), (2, 4), rows_in_task=most) for which, most in (("true", 300), ("true", 0), ("dataset_id = 1 or row_id < 2200", 250)))
    assert set(here) == set(spread) == set(mixed) == {1, 2}
    assert all(np.allclose(here[d], spread[d], equal_nan=True) for d in here) and np.allclose(here[1], mixed[1], equal_nan=True)
    assert all(np.isnan(c[0, 2:]).all() and np.isfinite(c[1]).all() for c in here.values())


def test_separation_equals_the_mean_over_all_pairs():
    # Made-up points in three clusters, one of them a single point, and a fourth without any.
    rng = np.random.default_rng(2)
    x, cluster = rng.normal(size=(31, 3)), np.array([0, 1] * 15 + [2])
    own = [x[cluster == c] for c in range(3)]
    n, mean, square = np.array([15, 15, 1, 0]), np.array([*(o.mean(axis=0) for o in own), [0.0] * 3]), np.array([*((o**2).sum(axis=1).mean() for o in own), 0.0])
    apart = ((x[:, None] - x) ** 2).sum(axis=2)
    for i, found in enumerate(clustering.separation_of(x, cluster, n, mean, square)):
        a = apart[i, cluster == cluster[i]].sum() / max(n[cluster[i]] - 1, 1)
        b = min(apart[i, cluster == c].mean() for c in range(3) if c != cluster[i])
        assert found == pytest.approx((b - a) / max(a, b) if n[cluster[i]] > 1 else 0.0)
