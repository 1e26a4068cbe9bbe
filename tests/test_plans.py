"""Plan checks: relational jobs stay in the JVM, push filters into the scan,
and do not depend on how the input is partitioned."""

import pytest
from homescope.plans import features as feature_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dataset_filter_reaches_the_scan(spark, small):
    text = plan_text(feature_jobs.search_listings(spark, small))
    assert "PushedFilters: [IsNotNull(dataset_id), EqualTo(dataset_id,7)]" in text
