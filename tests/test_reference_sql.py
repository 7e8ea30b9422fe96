"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import os

import pytest
from oracle import compare

from shopwindow.plans import log_jobs, metrics_jobs, stream_jobs, topic_jobs
from shopwindow.plans.reference_sql import reference_sql

MODULES = [topic_jobs, log_jobs, metrics_jobs, stream_jobs]


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    ok, msg = compare(job(name)(spark, sf001), sf001, SQL[name])
    assert ok, msg


ODD = ["window_metrics", "decode_messages", "hourly_rollup_report", "latest_metrics",
       "check_metrics", "report_notifications", "out_of_order_log_lines", "price_format_audit",
       "event_type_profile", "duplicate_messages", "reconcile_stream_with_batch"]


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    ok, msg = compare(job(name)(spark, odd), odd, SQL[name])
    assert ok, msg
