"""Once-only counts, the feed of closed windows and shoppers' visits, on small made-up topics and logs."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import at, messages, naive, quoted
from shopwindow.plans import stream_jobs
from shopwindow.plans.stream_jobs import (
    closed_window_feed_of,
    once_only_window_metrics,
    patient_notification_reports_of,
    shopper_visits,
)
from shopwindow.schemas import SHOP_LOG_SCHEMA, TOPIC_SCHEMA
from shopwindow.sources.topics import Topic, read_topic_stream
from shopwindow.streaming.once_only_stream import read_once_only, run_once_only_stream
from shopwindow.streaming.patient_reports import ARRIVING_METRICS


def line(seconds: int, kind: str = "view", product: str = "p1", price: str = "2.50") -> bytes:
    return quoted(f"{at(seconds):%Y-%m-%d %H:%M:%S} UTC,{kind},{product},,,,{price},u,s")


def add_file(spark, topic: str, payloads: list[bytes | None], first_offset: int = 0) -> None:
    rows = messages(spark, payloads).withColumn("offset", F.col("offset") + first_offset)
    rows.coalesce(1).write.mode("append").parquet(topic)


def test_an_event_counts_once_across_restarts(spark, tmp_path):
    topic, folder = str(tmp_path / "topic"), str(tmp_path / "run")
    sale = line(20, "purchase")
    untyped = quoted(f"{at(30):%Y-%m-%d %H:%M:%S} UTC")
    add_file(spark, topic, [line(10), line(10), sale, untyped, untyped, None, b"\xff\xfe"])
    run_once_only_stream(read_topic_stream(spark, Topic(path=topic)), folder)
    # The sale comes again after a stop; the same line in other bytes is another event.
    add_file(spark, topic, [sale, sale[1:-1], line(70)], first_offset=100)
    run_once_only_stream(read_topic_stream(spark, Topic(path=topic)), folder)
    run_once_only_stream(read_topic_stream(spark, Topic(path=topic)), folder)
    found = {r[0]: tuple(r)[2:] for r in read_once_only(spark, folder).collect()}
    assert found == {naive(at(0)): (3, 1, 0, 2, 500, 3), naive(at(60)): (1, 1, 0, 0, 0, 0)}


def test_deliveries_after_the_window_closed_change_nothing(spark, tmp_path):
    topic, folder = str(tmp_path / "topic"), str(tmp_path / "run")
    for number, payloads in enumerate([[line(10)], [line(1000)], [line(1001)], [line(10), line(11)]]):
        add_file(spark, topic, payloads, first_offset=10 * number)
        run_once_only_stream(read_topic_stream(spark, Topic(path=topic)), folder)
    found = {r[0]: (r["nr_of_events"], r["repeats"]) for r in read_once_only(spark, folder).collect()}
    assert found == {naive(at(0)): (1, 0), naive(at(960)): (2, 0)}


def test_closed_windows_come_once_with_quiet_ones_between(spark, tmp_path):
    topic = str(tmp_path / "topic")
    # Windows 0 and 1 have events, 2 to 8 are quiet, 9 (from 540 s) is closed by nothing.
    for number, payloads in enumerate([[line(65), line(5)], [line(6, "cart")], [line(590)], [b"no event"]]):
        add_file(spark, topic, payloads, first_offset=10 * number)
    rows = closed_window_feed_of(spark, Topic(path=topic)).orderBy("start_event_time").collect()
    assert [r["start_event_time"] for r in rows] == [naive(at(60 * i)) for i in range(8)]  # until 590 - 60 s
    assert [r["nr_of_events"] for r in rows] == [2, 1, 0, 0, 0, 0, 0, 0]
    assert rows[0]["nr_items_put_in_cart"] == 1


def test_no_window_closes_in_an_empty_topic(spark, tmp_path):
    add_file(spark, str(tmp_path / "topic"), [])
    assert closed_window_feed_of(spark, Topic(path=str(tmp_path / "topic"))).count() == 0


def test_visits_end_after_more_than_thirty_quiet_minutes(spark, tmp_path):
    def row(number: int, user: str | None, seconds: int | None, kind: str | None = "view"):
        time = None if seconds is None else f"{at(seconds):%Y-%m-%d %H:%M:%S} UTC"
        return (number, time, kind, "p", None, None, None, "1.00", user, None)

    log = [
        row(1, "a", 1800), row(2, "a", 0), row(3, "a", 3601, "purchase"), row(4, "a", 3601, "purchase"),
        row(5, "b", 100, None), row(6, "", 100), row(7, None, 100), row(8, "c", None), row(9, "A", 9_000_000),
    ]  # the second line is earlier than the first
    spark.createDataFrame(log, SHOP_LOG_SCHEMA).write.parquet(str(tmp_path / "shop_log.parquet"))
    found = {tuple(r) for r in shopper_visits(spark, str(tmp_path)).collect()}
    assert found == {
        ("a", naive(at(0)), naive(at(1800)), 2, 2, 0, 0, 0),
        ("a", naive(at(3601)), naive(at(3601)), 2, 0, 0, 2, 200),
        ("b", naive(at(100)), naive(at(100)), 0, 0, 0, 0, 0),
        ("A", naive(at(9_000_000)), naive(at(9_000_000)), 1, 1, 0, 0, 0),
    }


def test_empty_tables_give_no_rows(spark, tmp_path):
    for name, schema in (("shop_messages", TOPIC_SCHEMA), ("shop_log", SHOP_LOG_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert once_only_window_metrics(spark, str(tmp_path)).count() == 0
    assert shopper_visits(spark, str(tmp_path)).count() == 0


def test_notices_wait_for_their_rows(spark, tmp_path):
    """Made-up notices, each named for when its row comes; the row of a window arrives 300 s after its end."""
    notices, rows = str(tmp_path / "notices"), str(tmp_path / "rows")

    def notice(minute: int, count: int) -> bytes:
        start, end = [f"{at(60 * m):%Y-%m-%dT%H:%M:%S}.000Z" for m in (minute, minute + 1)]
        return f'{{"start_event_time":"{start}","end_event_time":"{end}","nr_of_events":{count}}}'.encode()

    sent = [
        (notice(0, 5), 70), (notice(0, 5), 71),  # before the row of 360 s, twice
        (notice(0, 6), 80),  # never stored
        (b"no notice", 90),
        (notice(40, 1), 1860), (notice(40, 2), 1859),  # row at 2760 s: just in time, and a second too late
        (notice(0, 5), 9000),  # long after the row
    ]
    for first, part in ((0, sent[:4]), (4, sent[4:6]), (6, sent[6:])):
        topic = messages(spark, [p for p, _ in part], [at(s) for _, s in part])
        topic.withColumn("offset", F.col("offset") + first).coalesce(1).write.mode("append").parquet(notices)
    stored = [(at(60 * m), at(60 * m + 60), n, viewed, 0, 0, 0, at(60 * m + 360)) for m, n, viewed in ((0, 5, 3), (0, 5, 4), (40, 1, 1), (40, 2, 2))]
    spark.createDataFrame(stored, ARRIVING_METRICS).coalesce(1).write.parquet(rows)

    found = {r["offset"]: r for r in patient_notification_reports_of(spark, Topic(path=notices), rows).collect()}
    assert {o: (r["status"], r["answered_at"]) for o, r in found.items()} == {
        0: ("report", naive(at(360))),
        1: ("report", naive(at(360))),
        2: ("orphan", naive(at(980))),
        4: ("report", naive(at(2760))),
        5: ("orphan", naive(at(2759))),
        6: ("report", naive(at(9000))),
    }
    assert found[0]["text"] == found[6]["text"] and "4" in found[0]["text"]


def test_small_triggers_keep_a_state_partition_for_each_core(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_jobs, "run_dir", lambda spark, name: f"{tmp_path}/{name}")
    empty = {name: str(tmp_path / name) for name in ("topic", "rows")}
    for name, schema in (("topic", TOPIC_SCHEMA), ("rows", ARRIVING_METRICS)):
        spark.createDataFrame([], schema).write.parquet(empty[name])
    assert patient_notification_reports_of(spark, Topic(path=empty["topic"]), empty["rows"]).count() == 0
    add_file(spark, str(tmp_path / "events"), [line(10), line(1000)])
    assert closed_window_feed_of(spark, Topic(path=str(tmp_path / "events"))).count() > 0
    cores = spark.sparkContext.defaultParallelism
    assert cores < int(spark.conf.get("spark.sql.shuffle.partitions"))
    for job in ("patient-reports", "closed-windows"):
        kept = [p for p in (tmp_path / job / "checkpoint/state/0").iterdir() if p.name.isdigit()]
        assert len(kept) == cores
