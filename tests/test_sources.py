"""Sources at cluster shape: split CSV files, folder tables, filters kept above decoding."""

from __future__ import annotations

import os

from helpers import quoted
from pyspark.sql import functions as F

from shopwindow.operators.decode import decode_messages
from shopwindow.operators.rows import compute_once
from shopwindow.schemas import LOG_FIELDS
from shopwindow.session import run_dir
from shopwindow.sources.event_log import scan_event_log


def test_line_numbers_survive_many_splits_per_file(spark, sf001):
    log = spark.read.parquet(f"{sf001}/shop_log.parquet")
    folder = run_dir(spark, "test-split-csv")
    (
        log.repartitionByRange(3, "line_no")
        .sortWithinPartitions("line_no")
        .select(*LOG_FIELDS)
        .write.option("header", "true")
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
    )
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        scanned = scan_event_log(spark, folder, multi_line=False)
        assert scanned.rdd.getNumPartitions() > 3
        got = {r.line_no: r.user_session for r in scanned.select("line_no", "user_session").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {r.line_no: r.user_session for r in log.select("line_no", "user_session").collect()}
    assert got == want


def test_stream_reads_a_table_stored_as_a_folder(spark, sf001):
    from shopwindow.plans.stream_jobs import stream_window_metrics
    from shopwindow.plans.topic_jobs import window_metrics

    folder = run_dir(spark, "test-folder-table")
    spark.read.parquet(f"{sf001}/shop_messages.parquet").repartition(4).write.parquet(
        f"{folder}/shop_messages.parquet"
    )
    assert os.path.isdir(f"{folder.replace('file:', '')}/shop_messages.parquet")
    streamed, batch = stream_window_metrics(spark, folder), window_metrics(spark, folder)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0


def test_row_filters_stay_above_the_decoding(spark):
    from helpers import messages

    # Made-up messages, one of them without a time.
    df = messages(spark, [quoted("2019-10-01 00:00:01 UTC,view,1,,,,1.00,s"), quoted("bad,view")])
    once = compute_once(decode_messages(df)).where(F.col("event_time").isNull())
    plan = once._jdf.queryExecution().optimizedPlan().toString()
    generate_at = plan.find("Generate")
    filter_at = plan.find("Filter")
    assert 0 <= filter_at < generate_at
    assert [r.offset for r in once.collect()] == [1]


def test_published_log_reads_back_as_a_complete_topic(spark, tmp_path):
    from shopwindow.plans.log_jobs import publish_event_log
    from shopwindow.sources.topics import Topic, read_topic

    # A made-up log whose second line has a line break inside a quoted brand.
    log = tmp_path / "log.csv"
    log.write_text(
        "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
        "2026-03-01 00:00:00 UTC,view,1,2,a.b,x,1.00,3,s\n"
        '2026-03-01 00:00:01 UTC,view,1,2,a.b,"x\ny",1.00,3,s\n'
        "2026-03-01 00:00:02 UTC,cart,1,2,a.b,x,1.00,3,s\n"
    )
    topic = Topic(path=str(tmp_path / "topic"))
    published = publish_event_log(spark, str(log), topic, partitions=1)
    assert [r.line_no for r in published.orderBy("line_no").collect()] == [1, 2, 3]
    back = read_topic(spark, topic).orderBy("offset").collect()
    assert [r.offset for r in back] == [0, 1, 2]
    assert all(r.broker_time and r.partition == 0 for r in back)
    assert b"x\\u000ay" in back[1].value or b"x\\ny" in back[1].value


# Made-up log lines.
HEADER = ",".join(LOG_FIELDS)
LINES = [f"2026-03-01 00:00:00 UTC,view,{i},2,a.b,x,1.00,3,s{i}" for i in range(1, 2001)]


def test_a_log_without_quoted_line_breaks_stays_in_its_splits(spark, tmp_path):
    (tmp_path / "log.csv").write_text("\n".join([HEADER, *LINES]) + "\n")
    settings = {"spark.sql.files.maxPartitionBytes": "16384", "spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = scan_event_log(spark, f"{tmp_path}/log.csv").select("line_no", "product_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert sorted((r.line_no, int(r.product_id)) for r in found) == [(i, i) for i in range(1, 2001)]
    assert len({r.task for r in found}) > 3


def test_many_tasks_parse_one_arriving_log(spark, tmp_path):
    from shopwindow.sources.event_log import parse_arriving_logs

    broken = list(LINES)
    broken[1000] = '2026-03-01 00:00:00 UTC,view,1001,2,a.b,"x\n\ny",1.00,"",s1001'
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs/log.csv").write_text("\n".join([HEADER, *broken]) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        for _ in range(2):  # the second run finds nothing new
            parse_arriving_logs(spark, f"{tmp_path}/logs", f"{tmp_path}/lines", f"{tmp_path}/checkpoint")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    back = spark.read.parquet(f"{tmp_path}/lines")
    rows = {int(r.product_id): (r.brand, r.user_id) for r in back.collect()}
    assert back.count() == len(rows) == 2000
    assert rows[1001] == ("x\n\ny", "") and rows[1002] == ("x", "3")
    assert len(list((tmp_path / "lines/batch_id=0").glob("*.parquet"))) > 3
