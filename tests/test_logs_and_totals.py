"""Splittable logs, corrected totals, resumable replays and summaries, against plain versions. Rows are made up where not read from tables."""

from __future__ import annotations

import glob
from collections import Counter

import pytest
from helpers import at, messages, quoted
from pyspark.sql import functions as F

from shopwindow.functions.money import price_to_cents
from shopwindow.operators.audits import published_differences
from shopwindow.operators.versions import rollup_windows
from shopwindow.operators.windows import window_metrics
from shopwindow.operators.decode import decode_messages
from shopwindow.plans import log_jobs
from shopwindow.plans.stream_jobs import live_hourly_totals_of
from shopwindow.schemas import LOG_FIELDS, MEASURES, METRICS_COLS
from shopwindow.session import run_dir
from shopwindow.sources.event_log import read_event_log, scan_event_log
from shopwindow.sources.metrics_store import append_metrics_idempotent
from shopwindow.sources.topics import Topic
from shopwindow.streaming.totals_stream import keep_totals, read_totals


@pytest.mark.parametrize("split_bytes", [37, 100, 10_000_000])
def test_a_log_with_quoted_line_breaks_is_read_by_many_tasks(spark, tmp_path, split_bytes):
    names = ["plain", '"two\nlines"', '"a ""quoted"" word"', '"\n\n"', '""', "", '"ends\n"', '"comma, and\nbreak,\n"']
    for file in range(2):
        lines = [",".join(LOG_FIELDS)] + [f"t{file}-{i},view,{i},,,{names[i * 5 % 8]},1.00,u," for i in range(40)]
        (tmp_path / f"{file}.csv").write_text("\n".join(lines) + "\n" * (file + 1))
    want = [tuple(r) for file in range(2) for r in read_event_log(spark, f"{tmp_path}/{file}.csv").collect()]
    keys = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for key, value in keys.items():
            spark.conf.set(key, value)
        found = scan_event_log(spark, str(tmp_path)).orderBy("line_no").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [tuple(r)[1:] for r in found] == want
    assert [r["line_no"] for r in found] == list(range(1, 81))


def test_prices_are_rounded_once(spark):
    prices = {"1.00499999999999999": 100, "0.0049999999999999994": 0, "1.005": 101, "-1.0050001": -101, "33.2": 3320, " 7 ": 700, "1.2345.6": None}
    df = spark.createDataFrame(list(prices.items()), "price string, cents long")
    assert {r["price"]: r["found"] for r in df.withColumn("found", price_to_cents(F.col("price"))).collect()} == prices


def test_an_append_writes_a_file_for_each_day(spark, sf001):
    table = run_dir(spark, "test-few-files")
    rows = spark.read.parquet(f"{sf001}/metric_versions.parquet").where("start_event_time is not null").repartition(16)
    append_metrics_idempotent(spark, rows, table)
    days = rows.select(F.to_date("start_event_time")).distinct().count()
    files = glob.glob(f"{table.removeprefix('file:')}/window_date=*/*.parquet")
    assert days <= len(files) <= days + 3


def test_hourly_totals_are_corrected(spark):
    """Late events revise earlier windows; after each trigger the totals equal a recount of all events so far."""
    view = lambda second: quoted(f"{at(second):%Y-%m-%d %H:%M:%S} UTC,view,1,,,b,1.00,u,s")
    triggers = [[0, 10, 3590], [20, 3605], [3545, 3599, 7201], [40]]
    folder, sent = run_dir(spark, "test-totals-topic"), []
    for seconds in triggers:
        messages(spark, [view(s) for s in seconds]).coalesce(1).write.mode("append").parquet(folder)
    found = {(r["batch_id"], r["hour"]): r["nr_of_events"] for r in live_hourly_totals_of(spark, Topic(path=folder)).collect()}
    hour = lambda second: at(second // 3600 * 3600).replace(tzinfo=None)
    want = {}
    for i, seconds in enumerate(triggers[:3]):  # the last trigger's event is behind the watermark
        sent += seconds
        want |= {(i, hour(s)): sum(x // 3600 == s // 3600 for x in sent) for s in seconds}
    assert found == want


def test_a_repeated_trigger_changes_no_total(spark, sf001):
    base = run_dir(spark, "test-repeated-trigger")
    windows = window_metrics(decode_messages(spark.read.parquet(f"{sf001}/shop_batches.parquet"))).select(*METRICS_COLS)
    half = windows.select(*METRICS_COLS[:2], *[F.floor(F.col(m) / 2).cast("long").alias(m) for m in MEASURES])
    sink = keep_totals(f"{base}/versions", f"{base}/totals")
    for batch, number in ((half, 0), (windows, 1), (windows, 1), (half, 0)):
        sink(batch, number)
    last = read_totals(spark, base).where("batch_id = 1").drop("batch_id")
    recount = rollup_windows(windows, 3600).drop("end_event_time").withColumnRenamed("start_event_time", "hour")
    assert last.count() == recount.count() > 0 and last.exceptAll(recount).isEmpty()


def test_a_stopped_replay_goes_on(spark, sf001):
    found = log_jobs.resumable_log_replay(spark, sf001)
    sliced = log_jobs.replay_log_in_slices(spark, sf001).where("slice is not null")
    assert found.select("line_no", "slice").exceptAll(sliced).isEmpty() and found.count() == sliced.count()


def test_finished_slices_are_not_published_again(spark):
    lines = spark.createDataFrame([(i, i % 7 if i % 5 else None, f"v{i}") for i in range(50)], "line_no long, slice long, value string")
    folder = run_dir(spark, "test-slices")
    assert [log_jobs.publish_slices(lines, folder, per_write=2, most=most) for most in (1, 2, None, None)] == [1, 2, 1, 0]
    assert sorted(r["line_no"] for r in spark.read.parquet(folder).collect()) == [i for i in range(50) if i % 5]


def test_visitors_are_close_to_an_exact_count(spark, sf001):
    found = log_jobs.visitors_by_period(spark, sf001).collect()
    log = log_jobs.shop_log(spark, sf001).where("user_id != ''").select(log_jobs.time_of(F.col("event_time")).alias("t"), "user_id").where("t is not null")
    want = {}
    for period in ("hour", "day"):
        for r in log.groupBy(F.date_trunc(period, "t").alias("s")).agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("v")).collect():
            want[period, r["s"]] = (r["n"], r["v"])
    assert {(r["period"], r["start_time"]): r["events"] for r in found} == {k: n for k, (n, _) in want.items()}
    assert all(abs(r["visitors"] - want[r["period"], r["start_time"]][1]) <= max(1, 0.05 * want[r["period"], r["start_time"]][1]) for r in found)


def test_every_planted_difference_is_found(spark):
    log = ["2026-03-01 10:00 a", "2026-03-01 10:00 a", "2026-03-01 10:00 b", "2026-03-01 10:01 c", "2026-03-01 10:02 d", ""]
    topic = ["2026-03-01 10:00 b", "2026-03-01 10:00 a", "2026-03-01 10:01 cx", "2026-03-01 10:02 d", "", ""]
    sides = [spark.createDataFrame([(v,) for v in values], "value string") for values in (log, topic)]
    a, b = Counter(log), Counter(topic)
    want = {(v, a[v], b[v]) for v in a | b if a[v] != b[v]}
    assert {tuple(r) for r in published_differences(*sides).collect()} == want
    assert published_differences(sides[0], sides[0]).isEmpty()
