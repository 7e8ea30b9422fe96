"""Laws the jobs must keep, checked over whole tables."""

from __future__ import annotations

import csv
import io
import json

from pyspark.sql import functions as F

from shopwindow.functions.encode import decode_notification, encode_notification
from shopwindow.operators.reconcile import reconcile
from shopwindow.operators.replay import render_log_messages
from shopwindow.operators.versions import latest_metrics, rollup_windows
from shopwindow.plans import stream_jobs, topic_jobs
from shopwindow.schemas import LOG_FIELDS, METRICS_KEY
from shopwindow.sources.tables import metric_versions, shop_log


def test_events_bound_the_item_counts(spark, sf001):
    w = topic_jobs.window_metrics(spark, sf001)
    items = F.col("nr_items_viewed") + F.col("nr_items_put_in_cart") + F.col("nr_items_sold")
    assert w.where(F.col("nr_of_events") < items).count() == 0


def test_gap_filled_row_count(spark, sf001):
    g = topic_jobs.gap_filled_window_metrics(spark, sf001)
    r = g.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.unix_seconds("start_event_time")).alias("lo"),
        F.max(F.unix_seconds("start_event_time")).alias("hi"),
    ).first()
    assert r.n == (r.hi - r.lo) // 60 + 1


def test_published_lines_decode_back_to_the_log(spark, sf001):
    log = shop_log(spark, sf001)
    rendered = render_log_messages(log).join(log, "line_no").collect()
    for r in rendered:
        fields = next(csv.reader(io.StringIO(json.loads(r.value), newline="")))
        assert fields == [r[f] if r[f] is not None else "" for f in LOG_FIELDS], r.line_no


def test_notifications_decode_to_their_key(spark, sf001):
    mv = metric_versions(spark, sf001)
    text = encode_notification(*[F.col(k) for k in METRICS_KEY])
    back = mv.select(*METRICS_KEY, decode_notification(text).alias("k"))
    mismatched = back.where(
        ~F.col("k.valid")
        | ~F.col("k.start_event_time").eqNullSafe(F.col("start_event_time"))
        | ~F.col("k.end_event_time").eqNullSafe(F.col("end_event_time"))
        | ~F.col("k.nr_of_events").eqNullSafe(F.col("nr_of_events"))
    )
    assert mismatched.count() == 0


def test_reconcile_is_empty_against_the_streams_own_output(spark, sf001):
    streamed = stream_jobs.stream_window_metrics(spark, sf001)
    stored = rollup_windows(latest_metrics(streamed), 3600)
    from shopwindow.operators.decode import decode_messages
    from shopwindow.operators.windows import window_metrics
    from shopwindow.sources.tables import shop_messages

    recount = window_metrics(decode_messages(shop_messages(spark, sf001)), 3600)
    assert reconcile(stored, recount).count() == 0


def test_publish_then_decode_is_the_identity_on_clean_lines(spark, sf001):
    from shopwindow.operators.decode import decode_log_events, decode_messages

    log = shop_log(spark, sf001)
    clean = F.lit(True)
    for f in LOG_FIELDS:
        clean = clean & F.col(f).isNotNull() & (F.col(f) != "") & ~F.col(f).rlike('[",]')
    clean_log = log.where(clean)
    messages = render_log_messages(clean_log).select(
        F.lit(0).alias("partition"),
        F.col("line_no").alias("offset"),
        F.current_timestamp().alias("broker_time"),
        F.col("value").cast("binary").alias("value"),
    )
    decoded = decode_messages(messages).select(
        F.col("offset").alias("line_no"), "event_time", "event_type", "product_id", "price_cents"
    )
    typed = decode_log_events(clean_log).select(
        "line_no", "event_time", "event_type", "product_id", "price_cents"
    )
    assert clean_log.count() > 0
    assert decoded.exceptAll(typed).count() == 0 and typed.exceptAll(decoded).count() == 0
