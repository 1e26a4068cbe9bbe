"""Training jobs store what scoring needs, and share one run log."""

import json

import numpy as np
import pytest

from homescope.operators import evaluation


@pytest.mark.parametrize("buckets", [1, 3, 50])
def test_curves_do_not_depend_on_the_score_ranges(spark, buckets):
    # Made-up scores: one run with many distinct scores and long straight pieces.
    rng = np.random.default_rng(1)
    scores = rng.permutation(600) / 600
    actual = (rng.random(600) < scores).astype(float)
    rows = [("r", i, "test", "classification", float(a), float(s > 0.5), float(s)) for i, (a, s) in enumerate(zip(actual, scores))]
    log = spark.createDataFrame(rows, "run_id string, row_id long, split string, task string, actual double, predicted double, score double")
    order = np.argsort(-scores)
    hits, n = actual[order], len(scores)
    tp, fp = np.cumsum(hits), np.cumsum(1 - hits)
    kept = [i for i in range(n) if i in (0, n - 1) or hits[i] != hits[i + 1]]
    expected = [(0, None, 0.0, 0.0)] + [
        (k + 1, scores[order][i], round(fp[i] / fp[-1], 4), round(tp[i] / tp[-1], 4)) for k, i in enumerate(kept)
    ]
    found = [(r.point, r.threshold, r.fpr, r.tpr) for r in evaluation.roc_curve(log, buckets).orderBy("point").collect()]
    assert len(found) == len(expected)
    assert all(f[:2] == e[:2] and np.allclose(f[2:], e[2:], atol=1e-4) for f, e in zip(found, expected))
