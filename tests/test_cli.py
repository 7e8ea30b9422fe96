"""The command-line entry point finds every folder-level job and runs one."""

from __future__ import annotations

from shopwindow.__main__ import jobs, main
from shopwindow.session import run_dir


def test_jobs_are_discovered():
    found = jobs()
    assert {"window_metrics", "hourly_rollup_report", "report_notifications", "stream_window_metrics"} <= set(found)


def test_a_job_writes_its_result(spark, sf001):
    out = run_dir(spark, "test-cli")
    main(["log_window_metrics", sf001, "--output", out])
    assert spark.read.parquet(out).count() > 0
