"""Texts that almost have the right form; all are made up for the test."""

from pyspark.sql import functions as F

from shopwindow.functions.encode import decode_notification
from shopwindow.functions.text import unwrap_payload
from shopwindow.functions.times import diff_truncated, parse_event_time
from shopwindow.sources.event_log import scan_event_log

NOTICE = '{"start_event_time":"2026-03-14T18:05:00.000Z","end_event_time":"2026-03-14T18:06:00.000Z","nr_of_events":4}'


def test_a_notice_is_exactly_one_json_object(spark):
    cases = {
        NOTICE: True, "\n\t " + NOTICE + " \n": True, NOTICE + "]": False, NOTICE + "] junk": False,
        NOTICE + "}": False, NOTICE.replace('"', "'"): False, NOTICE + NOTICE: False, f"[{NOTICE}]": False, "": False,
    }
    df = spark.createDataFrame(list(cases.items()), "text string, want boolean")
    assert df.where(decode_notification(F.col("text"))["valid"] != F.col("want")).collect() == []


def test_a_final_line_break_is_not_ignored(spark):
    df = spark.createDataFrame([("2026-03-14 18:05:00 UTC\n", '"abc"\n')], "t string, p string")
    row = df.select(parse_event_time(F.col("t")).alias("t"), unwrap_payload(F.col("p")).alias("p")).first()
    assert row["t"] is None and row["p"] != "abc"


def test_long_spans_are_exact(spark):
    df = spark.sql("select timestamp_micros(252455615999999999) as b, timestamp_micros(0) as a")
    row = df.select(diff_truncated(F.col("b"), F.col("a"), 1000).alias("x"), diff_truncated(F.col("a"), F.col("b"), 1000).alias("y")).first()
    assert (row["x"], row["y"]) == (252455615999999, -252455615999999)


def test_a_quoted_line_break_stays_in_its_row(spark, tmp_path):
    head = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
    (tmp_path / "log.csv").write_text(f'{head}\n,view,1,,,"two\nlines",1.00,,\n,cart,2,,,b,2.00,,\n')
    rows = scan_event_log(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r["line_no"], r["brand"]) for r in rows] == [(1, "two\nlines"), (2, "b")]
