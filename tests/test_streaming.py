"""The window stream with late data, store-and-notify, restarts and the report stream."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from shopwindow.operators.decode import decode_messages
from shopwindow.operators.versions import latest_metrics
from shopwindow.operators.windows import window_metrics
from shopwindow.session import run_dir
from shopwindow.sources.metrics_store import create_metrics_table, read_metrics_table
from shopwindow.sources.topics import Topic, read_topic, read_topic_stream
from shopwindow.streaming.metrics_stream import read_revisions, run_metrics_stream

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Made-up event times (epoch seconds) of each trigger; every event is a view.
BATCHES = [[5, 20], [40, 70], [200], [50], [55, 130, 210]]


def write_topic_file(folder: str, index: int, times: list[int], offset: int) -> None:
    values, brokers = [], []
    for t in times:
        ts = EPOCH + dt.timedelta(seconds=t)
        values.append(json.dumps(f"{ts:%Y-%m-%d %H:%M:%S} UTC,view,1,,,,1.00,s").encode())
        brokers.append(ts)
    table = pa.table({
        "offset": pa.array(range(offset, offset + len(times)), pa.int64()),
        "partition": pa.array([0] * len(times), pa.int32()),
        "broker_time": pa.array(brokers, pa.timestamp("us", tz="UTC")),
        "value": pa.array(values, pa.binary()),
    })
    path = os.path.join(folder, f"part-{index:03d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


def run(spark, folder, base):
    source = read_topic_stream(spark, Topic(path=folder), max_files_per_trigger=1)
    run_metrics_stream(source, f"{base}/metrics", f"{base}/notices", f"{base}/checkpoint").awaitTermination()


def test_late_data_revises_windows_and_restart_changes_nothing(spark, tmp_path):
    folder = str(tmp_path / "topic")
    os.makedirs(folder)
    offset = 0
    for i, times in enumerate(BATCHES[:3]):
        write_topic_file(folder, i, times, offset)
        offset += len(times)
    base = run_dir(spark, "test-stream")
    create_metrics_table(spark, f"{base}/metrics")
    run(spark, folder, base)
    for i, times in enumerate(BATCHES[3:], start=3):
        write_topic_file(folder, i, times, offset)
        offset += len(times)
    run(spark, folder, base)
    run(spark, folder, base)

    revisions = read_revisions(spark, f"{base}/metrics", f"{base}/notices")
    per_batch = {}
    for r in revisions.collect():
        per_batch.setdefault(r.batch_id, set()).add((int(r.start_event_time.timestamp()), r.nr_of_events))
    # Batch ids may skip numbers (a restart can run a batch without data).
    emitted = [per_batch[b] for b in sorted(per_batch)]
    assert emitted[:3] == [{(0, 2)}, {(0, 3), (60, 1)}, {(180, 1)}]
    assert emitted[-1] == {(120, 1), (180, 2)}
    assert all(s == {(0, 4)} for s in emitted[3:-1])
    # Event 55 arrives after its window closed and never counts.
    latest = {int(r.start_event_time.timestamp()): r.nr_of_events
              for r in latest_metrics(read_metrics_table(spark, f"{base}/metrics")).collect()}
    assert latest[0] in (3, 4) and latest[120] == 1 and latest[180] == 2

    # Nothing stored twice; notifications exactly one per revision.
    stored = read_metrics_table(spark, f"{base}/metrics")
    assert stored.count() == stored.select("start_event_time", "end_event_time", "nr_of_events").distinct().count()
    assert spark.read.parquet(f"{base}/notices").count() == revisions.count()

    # A batch recount differs from the stream exactly in the window that lost a row.
    recount = window_metrics(decode_messages(read_topic(spark, Topic(path=folder))), 60)
    counts = {int(r.start_event_time.timestamp()): r.nr_of_events for r in recount.collect()}
    assert counts[0] == 5 and counts[120] == 1 and counts[180] == 2
    differing = {w for w, n in counts.items() if latest.get(w) != n}
    assert differing == {0}


def test_single_trigger_equals_batch(spark, sf001):
    from shopwindow.plans.stream_jobs import stream_window_metrics
    from shopwindow.plans.topic_jobs import window_metrics as batch

    s, b = stream_window_metrics(spark, sf001), batch(spark, sf001)
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


def test_report_stream_survives_restart(spark, sf001):
    from shopwindow.plans.stream_jobs import report_notifications

    out = report_notifications(spark, sf001)
    total = spark.read.parquet(f"{sf001}/metric_notices.parquet").count()
    assert out.count() == total
    assert out.select("partition", "offset").distinct().count() == out.count()
    assert {r.status for r in out.select("status").distinct().collect()} <= {"report", "orphan", "rejected"}


def test_report_stream_consumes_the_metrics_streams_notices(spark, sf001):
    from shopwindow.plans.stream_jobs import metrics_stream_to_end, report_stream_to_end
    from shopwindow.streaming.report_stream import read_outcomes

    base = metrics_stream_to_end(spark, Topic(path=f"{sf001}/shop_messages.parque[t]"))
    notices = Topic(path=f"{base}/notices")
    published = read_topic(spark, notices)
    assert published.select("partition", "offset").distinct().count() == published.count() > 0
    # The table is written before the notices, so every notice finds its row.
    report = read_outcomes(spark, f"{report_stream_to_end(spark, notices, f'{base}/metrics', by_date=True)}/out")
    assert {r.status for r in report.select("status").distinct().collect()} == {"report"}
    assert report.count() == published.count()


def test_replaying_a_batch_through_the_sink_changes_nothing(spark):
    from shopwindow.schemas import METRICS_SCHEMA
    from shopwindow.streaming.metrics_stream import store_and_notify

    def at_s(s):
        return EPOCH + dt.timedelta(seconds=s)

    rows = [(at_s(0), at_s(60), 2, 1, 0, 0, 0), (at_s(60), at_s(120), 1, 0, 0, 1, 250)]
    batch = spark.createDataFrame(rows, METRICS_SCHEMA)
    base = run_dir(spark, "test-sink-replay")
    create_metrics_table(spark, f"{base}/metrics")
    sink = store_and_notify(f"{base}/metrics", f"{base}/notices")
    sink(batch, 7)
    sink(batch, 7)
    assert read_metrics_table(spark, f"{base}/metrics").count() == 2
    published = read_topic(spark, Topic(path=f"{base}/notices"))
    assert published.count() == 2
    assert published.select("partition", "offset").distinct().count() == 2


def test_late_data_in_one_run_and_its_drop_audit(spark, tmp_path):
    from pyspark.sql import functions as F

    from shopwindow.operators.audits import late_event_drops

    # The made-up late-data batches, a file and a trigger each; the offset tells the batch.
    folder = str(tmp_path / "topic")
    os.makedirs(folder)
    for i, times in enumerate(BATCHES):
        write_topic_file(folder, i, times, i * 10)
    base = run_dir(spark, "test-late-data")
    create_metrics_table(spark, f"{base}/metrics")
    run(spark, folder, base)
    emitted = {}
    for r in read_revisions(spark, f"{base}/metrics", f"{base}/notices").collect():
        emitted.setdefault(r.batch_id, {})[int((r.start_event_time - dt.datetime(1970, 1, 1)).total_seconds())] = r.nr_of_events
    assert [emitted[b] for b in sorted(emitted)] == [{0: 2}, {0: 3, 60: 1}, {180: 1}, {0: 4}, {120: 1, 180: 2}]

    messages = read_topic(spark, Topic(path=folder)).withColumn("batch_id", F.floor(F.col("offset") / 10))
    dropped = late_event_drops(decode_messages(messages, keep=("batch_id",))).select(
        F.unix_seconds("event_time"), "batch_id", F.unix_seconds("watermark")
    )
    assert [tuple(r) for r in dropped.collect()] == [(55, 4, 140)]


def test_log_replay_reports_every_version(spark, data_root):
    from pyspark.sql import functions as F

    from shopwindow.operators.replay import render_log_messages
    from shopwindow.plans.stream_jobs import replay_log_to_reports
    from shopwindow.sources.tables import shop_log

    folder, days = f"{data_root}/sf0.001", 10
    log = shop_log(spark, folder)
    got = replay_log_to_reports(spark, folder, days * 86400).collect()
    messages = render_log_messages(log).select(
        F.lit(0).alias("partition"), F.col("line_no").alias("offset"), F.col("value").cast("binary").alias("value")
    )
    whole = window_metrics(decode_messages(messages), days * 86400)
    newest = {}
    for r in sorted(got, key=lambda r: r.slice):
        assert r.nr_of_events >= newest.get(r.start_event_time, 0)
        assert f": {r.nr_of_events}\n" in r.report
        newest[r.start_event_time] = r.nr_of_events
    assert len(got) > len(newest) > 1
    assert newest == {r.start_event_time: r.nr_of_events for r in whole.collect()}


def test_log_replay_keeps_few_state_partitions(spark, tmp_path, monkeypatch):
    from helpers import log_rows

    from shopwindow.plans import stream_jobs

    # Made-up lines on two days.
    days = [f"2019-10-0{day} 00:00:01 UTC" for day in (1, 1, 2)]
    log_rows(spark, [(day, "view", "1", "1.00") for day in days]).write.parquet(f"{tmp_path}/shop_log.parquet")
    monkeypatch.setattr(stream_jobs, "run_dir", lambda spark, name: f"{tmp_path}/{name}")
    got = stream_jobs.replay_log_to_reports(spark, str(tmp_path)).collect()
    assert sorted((r.slice, r.nr_of_events) for r in got) == [(0, 2), (1, 1)]
    state = [p.name for p in (tmp_path / "replay/checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert len(state) == 2 < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_log_folder_stream_takes_each_file_once(spark, data_root):
    from pyspark.sql import functions as F

    from shopwindow.operators.decode import log_events
    from shopwindow.schemas import LOG_FIELDS
    from shopwindow.sources.event_log import stream_event_log
    from shopwindow.streaming.metrics_stream import run_log_folder_stream

    log = spark.read.parquet(f"{data_root}/sf0.001/shop_log.parquet")
    staged = run_dir(spark, "test-log-parts")
    (
        log.repartitionByRange(4, "line_no").sortWithinPartitions("line_no").select(*LOG_FIELDS)
        .write.option("header", "true").option("escape", '"').option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(staged)
    )
    parts = sorted(p for p in spark.read.text(staged).inputFiles())
    folder = run_dir(spark, "test-log-folder")
    base = run_dir(spark, "test-log-stream")
    for batch in (parts[:2], parts[2:]):
        for p in batch:
            spark.read.text(p).coalesce(1).write.mode("append").text(folder)
        lines = stream_event_log(spark, folder, max_files_per_trigger=1)
        run_log_folder_stream(lines, f"{base}/metrics", f"{base}/notices", f"{base}/ckpt").awaitTermination()

    stored = read_metrics_table(spark, f"{base}/metrics")
    keys = ["start_event_time", "end_event_time", "nr_of_events"]
    assert stored.count() == stored.select(*keys).distinct().count() > 0
    newest = latest_metrics(stored)
    batch = window_metrics(log_events(log), 3600)
    over = newest.join(batch, ["start_event_time", "end_event_time"]).where(
        newest.nr_of_events > batch.nr_of_events
    )
    assert over.count() == 0
    assert newest.agg(F.sum("nr_of_events")).first()[0] <= batch.agg(F.sum("nr_of_events")).first()[0]
