"""Checks of jobs whose result is stated by a rule rather than by SQL:
brute-force recomputation with pandas or NumPy, round trips and laws."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from homescope.functions.columns import float_text
from homescope.operators import evaluation, features
from homescope.plans import anomalies, features as feature_jobs
from homescope.sources import uploads
from homescope.streaming import jobs


def test_float_text_matches_python(spark):
    values = [109600.0, 85.5, 1.2e7, 123456789.5, 0.0005, 1e-05, -3.25, 0.1, 250000.0, 1e20]
    got = spark.createDataFrame([(v,) for v in values], "x double").select(float_text("x").alias("t")).toPandas()["t"]
    want = [str(int(v)) if v == int(v) else repr(v) for v in values]
    assert list(got) == want


def test_search_renders_cells_like_the_listing_view(spark):
    # Made-up listings for the test.
    rows = [
        (1, 7, 109600.0, "Flat", True),
        (2, 7, float("nan"), "HOUSE", None),
        (3, 7, 12000000.0, None, False),
        (4, 8, 85.5, "flat", True),
    ]
    df = spark.createDataFrame(rows, "row_id long, dataset_id long, price double, category string, garage boolean")
    cols = ["price", "category", "garage"]

    def ids(text):
        return sorted(r.row_id for r in features.search_rows(df, 7, text, cols).collect())

    assert ids("fla") == [1]
    assert ids("[null]") == [2, 3]
    assert ids("12000000") == [3]
    assert ids("TRUE") == [1]
    assert ids("  ") == [1, 2, 3]


def test_ingest_uploads_parses_and_quarantines(spark):
    # Made-up upload lines for the test.
    lines = [
        (1, 1, "\ufeffprecio,area_m2,habitaciones,tipo,notes"),
        (1, 2, ' 250000 ,"85,5",3,flat,ok'),
        (1, 3, "1.2e5,NA,2,house,"),
        (1, 4, "12O000,70,x,villa,n"),
        (1, 5, ""),
        (1, 6, "precio,area_m2,habitaciones,tipo,notes"),
        (1, 7, "1,2,3"),
        (2, 1, "price,area"),
    ]
    df = spark.createDataFrame(lines, "dataset_id long, line_no long, line string")
    got = {r.line_no: r for r in uploads.ingest_uploads(df).collect()}
    assert sorted(got) == [2, 3, 4]
    assert got[2].price == 250000.0 and got[2].area is None and got[2].rooms == 3 and got[2].category == "flat"
    assert got[3].price == 120000.0 and got[3].area is None
    assert got[4].price is None and got[4].rooms is None and got[4].area == 70.0
    reasons = {r.line_no: r.reason for r in uploads.quarantine(df).collect()}
    assert reasons == {5: "blank", 6: "header", 7: "field_count"}


def test_train_test_split_counts(spark, small):
    from homescope.sources.tables import listings

    rows = listings(spark, small)
    split = feature_jobs.train_test_split(spark, small).toPandas()
    cats = rows.where("dataset_id = 7 AND category IS NOT NULL").select("row_id", "category").toPandas()
    merged = cats.merge(split, on="row_id")
    assert len(merged) == len(cats) == len(split)
    n = len(cats)
    assert (merged.split == "test").sum() == math.ceil(0.2 * n)
    sizes = merged.groupby("category").size()
    if sizes.min() >= 2:
        tests = merged[merged.split == "test"].groupby("category").size().reindex(sizes.index, fill_value=0)
        assert ((tests - 0.2 * sizes).abs() < 1).all()
    again = feature_jobs.train_test_split(spark, small).toPandas()
    assert split.sort_values("row_id").reset_index(drop=True).equals(again.sort_values("row_id").reset_index(drop=True))


def test_preview_page_positions(spark, odd):
    from homescope.sources.tables import listings

    page = feature_jobs.preview_page(spark, odd, 7, 3, 20).toPandas().sort_values("position")
    ids = listings(spark, odd).where("dataset_id = 7").select("row_id").toPandas().row_id.sort_values().tolist()
    assert page.row_id.tolist() == ids[40:60]
    assert page.position.tolist() == list(range(41, 61))
    assert (page.n_rows == len(ids)).all()
    last = feature_jobs.preview_page(spark, odd, 7, 10**6, 20).toPandas()
    assert (last.page == math.ceil(len(ids) / 20)).all()


def brute_roc(frame):
    frame = frame.drop_duplicates()
    pos = (frame.actual == 1).astype(int)
    by = pd.DataFrame({"s": frame.score, "p": pos, "n": 1 - pos}).groupby("s").sum().sort_index(ascending=False)
    tp, fp = by.p.cumsum().to_numpy(), by.n.cumsum().to_numpy()
    keep = np.r_[True, np.logical_or(np.diff(fp, 2) != 0, np.diff(tp, 2) != 0), True]
    tp, fp, th = tp[keep], fp[keep], by.index.to_numpy()[keep]
    return np.r_[0, fp] / fp[-1], np.r_[0, tp] / tp[-1], th


def test_roc_curve_and_auc_against_brute_force(spark, odd):
    log = spark.read.parquet(os.path.join(odd, "run_predictions.parquet"))
    curve = evaluation.roc_curve(log).toPandas()
    auc = evaluation.roc_auc(log).toPandas().set_index("run_id")
    pdf = log.where("split = 'test' AND score IS NOT NULL").select(*evaluation.LOG_COLUMNS).toPandas()
    assert len(auc) > 0
    for run, frame in pdf.groupby("run_id"):
        if run not in auc.index:
            continue
        fpr, tpr, _ = brute_roc(frame)
        got = curve[curve.run_id == run].sort_values("point")
        assert np.allclose(got.fpr, np.round(fpr, 4), atol=1e-4)
        assert np.allclose(got.tpr, np.round(tpr, 4), atol=1e-4)
        u = frame.drop_duplicates()
        p, n = u[u.actual == 1].score.to_numpy(), u[u.actual != 1].score.to_numpy()
        pairs = (p[:, None] > n[None, :]).sum() + 0.5 * (p[:, None] == n[None, :]).sum()
        assert math.isclose(auc.loc[run, "auc"], pairs / (len(p) * len(n)), rel_tol=1e-9)


@pytest.mark.slow
def test_anomaly_flags_about_five_percent(spark, small):
    scores = anomalies.price_anomaly_scores(spark, small).toPandas()
    from homescope.sources.tables import listings

    rows = listings(spark, small).select("row_id", "dataset_id", "price").toPandas().merge(scores, on="row_id")
    assert len(rows) == len(scores)
    for _, g in rows.groupby("dataset_id"):
        if len(g) >= 100:
            assert 0.03 <= g.flagged.mean() <= 0.07
        finite = g[np.isfinite(g.price)]
        extreme = finite[finite.price > 100 * finite.price.median()]
        assert extreme.flagged.all()


def test_stream_restart_counts_nothing_twice(spark, odd, tmp_path):
    work = str(tmp_path / "runs")
    first = jobs.stream_run_status(spark, odd, work=work).toPandas().sort_values(["day", "status"]).reset_index(drop=True)
    again = jobs.stream_run_status(spark, odd, work=work).toPandas().sort_values(["day", "status"]).reset_index(drop=True)
    assert first.equals(again)
    total = spark.read.parquet(os.path.join(odd, "run_records.parquet")).count()
    assert first.n.sum() <= total


def test_a_restarted_stream_emits_no_content_twice(spark, odd, tmp_path):
    rows = spark.read.parquet(os.path.join(odd, "listings.parquet")).limit(300)
    first, later = rows.where("row_id % 3 > 0"), rows.where("row_id % 3 = 0")
    folder, work = str(tmp_path / "listings.parquet"), str(tmp_path / "work")
    first.write.parquet(folder)
    jobs.stream_listing_dedupe(spark, str(tmp_path), work=work)
    first.unionByName(later).withColumn("row_id", F.col("row_id") + 10**9).write.mode("append").parquet(folder)
    counts = jobs.stream_listing_dedupe(spark, str(tmp_path), work=work).toPandas()
    data = [c for c in rows.columns if c not in ("row_id", "loaded_at")]
    stored = spark.read.parquet(folder)
    groups = stored.groupBy(data).agg(F.min("row_id").alias("row_id"), F.count("*").alias("n")).toPandas()
    emitted = spark.read.parquet(f"{work}/contents")
    assert emitted.count() == emitted.select(data).distinct().count() == len(groups)
    assert dict(zip(counts.row_id, counts.n_copies)) == dict(zip(groups.row_id, groups.n))


def test_cleaned_copies_are_written_and_registered(spark, small, tmp_path):
    from homescope.sources.cleaned import write_cleaned
    from homescope.sources.tables import read_table

    out = str(tmp_path / "cleaned")
    report = write_cleaned(listings_of(spark, small), read_table(spark, small, "datasets"), out).toPandas()
    registry = spark.read.parquet(out + "/datasets").toPandas()
    copies = spark.read.parquet(out + "/listings").groupBy("dataset_id").count().toPandas()
    merged = report.merge(registry, left_on="new_dataset_id", right_on="dataset_id", suffixes=("", "_reg"))
    assert len(merged) == len(report)
    assert (merged.n_rows == merged.rows_after).all()
    assert (merged.parent_id == merged.dataset_id).all()
    assert merged.name.str.endswith(" (Clean)").all() and merged.is_clean.all()
    counts = dict(zip(copies.dataset_id, copies["count"]))
    assert all(counts.get(r.new_dataset_id, 0) == r.rows_after for r in report.itertuples())


def listings_of(spark, root):
    from homescope.sources.tables import listings

    return listings(spark, root)
