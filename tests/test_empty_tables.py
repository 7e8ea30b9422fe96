"""Every folder-level job copes with empty tables."""

from __future__ import annotations

import pytest

from shopwindow.__main__ import jobs
from shopwindow.session import run_dir
from shopwindow.sources.tables import TABLE_SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = run_dir(spark, "test-empty-tables")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_on_empty_tables(spark, empty_dir, name):
    df = jobs()[name](spark, empty_dir)
    assert df.count() == 0 or name == "check_metrics"
