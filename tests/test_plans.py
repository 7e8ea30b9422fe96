"""Every folder-level batch job plans without Python evaluation and reads pruned columns."""

from __future__ import annotations

import pytest

from shopwindow.__main__ import jobs

STREAMS = {"stream_window_metrics", "report_notifications"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", sorted(set(jobs()) - STREAMS))
def test_no_python_in_the_plan(spark, sf001, name):
    df = jobs()[name](spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


def test_topic_jobs_read_only_the_columns_they_need(spark, sf001):
    from shopwindow.plans import topic_jobs

    plan = topic_jobs.arrival_lag_by_hour(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<broker_time:timestamp,value:binary>" in plan
