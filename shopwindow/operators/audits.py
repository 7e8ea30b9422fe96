"""Data-quality audits of the event topic, the log and the metrics table.

Most audits are one scan plus one aggregation or join. Quantiles use Spark's
mergeable approximate percentile and running maxima use key blocks, so no day,
window or stretch of the log is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwindow.functions.money import (
    TWO_DECIMAL_AMOUNT,
    outside_int32,
    point_deleted_cents,
    price_to_cents,
)
from shopwindow.functions.text import comma_fields, csv_fields, message_text
from shopwindow.functions.times import (
    diff_truncated,
    epoch_bucket,
    parse_event_time,
    utc_date,
    utc_hour,
)
from shopwindow.operators.rows import compute_once
from shopwindow.operators.scans import prior_max

from shopwindow.schemas import (
    KNOWN_EVENT_TYPES,
    MEASURES,
    METRICS_COLS,
    METRICS_KEY,
    PRICE_POS,
    PRODUCT_POS,
    PURCHASE,
    TYPE_POS,
)

def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Payloads (byte for byte) carried by two or more messages."""
    g = (
        messages.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("broker_time").alias("first_broker_time"),
            F.max("broker_time").alias("last_broker_time"),
        )
        .where(F.col("copies") >= 2)
    )
    return g.select(
        message_text(F.col("value")).alias("value"), "copies", "first_broker_time", "last_broker_time"
    )


def future_events(decoded: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Messages stamped more than ``threshold_seconds`` after their arrival."""
    ahead = F.unix_micros(F.col("event_time")) - F.unix_micros(F.col("broker_time"))
    return decoded.where(ahead > F.lit(threshold_seconds * 1_000_000)).select(
        "partition",
        "offset",
        "event_time",
        "broker_time",
        diff_truncated(F.col("event_time"), F.col("broker_time"), 1_000_000).alias("ahead_s"),
    )


def arrival_lag(decoded: DataFrame) -> Column:
    """broker_time - event_time in whole milliseconds, truncated toward zero."""
    return diff_truncated(F.col("broker_time"), F.col("event_time"), 1000)


def arrival_lag_by_hour(decoded: DataFrame) -> DataFrame:
    """Per UTC hour of event time: events, slowest arrival and counts over 60 s / 1 h.

    Messages without a time form one group that is dropped after aggregating,
    so no filter is pushed below the decoding projection.
    """
    lagged = decoded.select(
        utc_hour(F.col("event_time")).alias("hour"), arrival_lag(decoded).alias("lag")
    )
    g = lagged.groupBy("hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("lag").alias("max_lag_ms"),
        F.count_if(F.col("lag") > F.lit(60_000)).alias("over_60s"),
        F.count_if(F.col("lag") > F.lit(3_600_000)).alias("over_1h"),
        F.count("hour").alias("_timed"),
    )
    return g.where(F.col("_timed") > 0).drop("_timed")


QUANTILES = [0.5, 0.9, 0.99, 0.999]
QUANTILE_COLS = ["p50_ms", "p90_ms", "p99_ms", "p999_ms"]


def lateness_quantiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of event time: exact count and approximate lag percentiles.

    ``percentile_approx`` returns actual values whose rank is within
    count / accuracy of the exact rank.
    """
    lagged = decoded.select(
        utc_date(F.col("event_time")).alias("day"), arrival_lag(decoded).alias("lag")
    )
    g = lagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("lag", QUANTILES, accuracy).alias("_q"),
        F.count("day").alias("_timed"),
    )
    return g.where(F.col("_timed") > 0).select(
        "day", "events", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(QUANTILE_COLS)]
    )


def late_arrivals(decoded: DataFrame, size_seconds: int = 60, lateness_seconds: int = 60) -> DataFrame:
    """Per window: messages that arrived at or after window end + allowed lateness."""
    keyed = decoded.select(
        epoch_bucket(F.col("event_time"), size_seconds).alias("_s"),
        F.unix_micros(F.col("broker_time")).alias("_b"),
        "event_type",
        "price_cents",
    )
    deadline = (F.col("_s") + F.lit(size_seconds + lateness_seconds)) * F.lit(1_000_000)
    late = F.coalesce(F.col("_b") >= deadline, F.lit(False))
    g = keyed.groupBy("_s").agg(
        F.count_if(late).alias("_late"),
        F.count_if(late & F.col("event_type").isNotNull()).alias("late_events"),
        F.coalesce(
            F.sum(F.when(late & (F.col("event_type") == F.lit(PURCHASE)), F.col("price_cents"))),
            F.lit(0),
        )
        .cast("long")
        .alias("late_value_in_cent"),
    )
    # _late counts only timed rows (an untimed row has no deadline), so the
    # group of rows without a time drops out here, after the aggregate.
    return g.where(F.col("_late") > 0).select(
        F.timestamp_seconds("_s").alias("start_event_time"),
        F.timestamp_seconds(F.col("_s") + F.lit(size_seconds)).alias("end_event_time"),
        "late_events",
        "late_value_in_cent",
    )


def out_of_order_lines(spark: SparkSession, log: DataFrame) -> DataFrame:
    """Log lines with a time earlier than the latest time of any earlier line.

    Lines without a time stay in the scan (the running maximum skips them)
    rather than being filtered first, which would parse every time twice.
    """
    timed = log.select("line_no", parse_event_time(F.col("event_time")).alias("event_time"))
    scanned = prior_max(spark, timed, "line_no", "event_time", out="prior_max", keys=log.select("line_no"))
    return scanned.where(F.col("event_time") < F.col("prior_max")).select(
        "line_no",
        "event_time",
        "prior_max",
        diff_truncated(F.col("prior_max"), F.col("event_time"), 1_000_000).alias("behind_s"),
    )


def price_format_audit(log: DataFrame) -> DataFrame:
    """Prices that are not plain two-decimal amounts, with both cent readings."""
    price = F.col("price")
    return log.where(price.isNotNull() & ~price.rlike(TWO_DECIMAL_AMOUNT)).select(
        "line_no",
        "price",
        price_to_cents(price).alias("price_cents"),
        point_deleted_cents(price).alias("point_deleted"),
    )


def shifted_field_messages(lines: DataFrame) -> DataFrame:
    """Messages whose type, product or price differ between comma and CSV reading.

    Without a double quote both readings agree, so only quoted lines are parsed.
    """
    positions = [TYPE_POS, PRODUCT_POS, PRICE_POS]
    quoted = lines.where(F.col("line").contains('"'))
    split_vals = comma_fields(F.col("line"), positions)
    csv_vals = csv_fields(F.col("line"), positions)
    both = compute_once(
        quoted.select(
            "partition",
            "offset",
            *[c.alias(f"s{p}") for c, p in zip(split_vals, positions)],
            *[c.alias(f"c{p}") for c, p in zip(csv_vals, positions)],
        )
    )
    differs = F.lit(False)
    for p in positions:
        differs = differs | ~F.col(f"s{p}").eqNullSafe(F.col(f"c{p}"))
    return both.where(differs).select(
        "partition",
        "offset",
        F.col(f"s{PRICE_POS}").alias("split_price"),
        F.col(f"c{PRICE_POS}").alias("csv_price"),
    )


def event_type_profile(decoded: DataFrame) -> DataFrame:
    """Per exact type spelling (and NULL): messages, timed messages, known flag."""
    g = decoded.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count("event_time").alias("timed")
    )
    known = F.coalesce(F.col("event_type").isin(*KNOWN_EVENT_TYPES), F.lit(False))
    return g.select("event_type", "events", "timed", known.alias("known"))


def check_metrics(metrics: DataFrame) -> DataFrame:
    """Constraint violations of the metrics table, one row per rule and key.

    Rules: 'null' (any NULL column), 'duplicate_key' (key in more than one
    row; rows counts all of them) and 'out_of_range' (a measure outside the
    32-bit signed range). NULL keys group together.
    """
    any_null = F.lit(False)
    for c in METRICS_COLS:
        any_null = any_null | F.col(c).isNull()
    out_of_range = F.lit(False)
    for m in MEASURES:
        out_of_range = out_of_range | F.coalesce(outside_int32(F.col(m)), F.lit(False))
    g = metrics.groupBy(*METRICS_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(any_null).alias("_null"),
        F.count_if(out_of_range).alias("_range"),
    )
    rules = F.array(
        F.struct(F.lit("null").alias("rule"), F.col("_null").alias("rows")),
        F.struct(
            F.lit("duplicate_key").alias("rule"),
            F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(F.lit(0)).alias("rows"),
        ),
        F.struct(F.lit("out_of_range").alias("rule"), F.col("_range").alias("rows")),
    )
    exploded = g.select(*METRICS_KEY, F.explode(rules).alias("_r"))
    return exploded.where(F.col("_r.rows") > 0).select(
        F.col("_r.rule").alias("rule"), *METRICS_KEY, F.col("_r.rows").alias("rows")
    )


def late_event_drops(decoded: DataFrame, size_seconds: int = 60, delay_seconds: int = 60) -> DataFrame:
    """Events a watermarked window stream drops, given the trigger that read each.

    ``decoded`` has partition, offset, ``batch_id`` (the trigger, in rising order),
    event_time and event_type. A trigger's ``watermark`` is the latest event time
    of all earlier triggers minus ``delay_seconds``, and never before 1970. Spark
    filters late rows with the watermark of the trigger before, so an event is
    dropped when its window's end is at or behind that one.
    """
    latest = decoded.groupBy("batch_id").agg(F.max("event_time").alias("latest"))

    def mark(triggers_back: int) -> Column:
        # One row per trigger, so one task can order them.
        earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -triggers_back)
        delay = F.make_dt_interval(secs=F.lit(delay_seconds))
        return F.greatest(F.max("latest").over(earlier) - delay, F.timestamp_seconds(F.lit(0)))

    marks = latest.select("batch_id", mark(1).alias("watermark"), mark(2).alias("_closed"))
    window_end = F.timestamp_seconds(epoch_bucket(F.col("event_time"), size_seconds) + F.lit(size_seconds))
    # A coalesced flag, so no NULL filter is inferred and pushed into the decoding.
    dropped = F.coalesce(window_end <= F.col("_closed"), F.lit(False))
    return decoded.join(marks, "batch_id").where(dropped).select(
        "partition", "offset", "batch_id", "event_time", "event_type", "watermark"
    )


def lateness_budget(decoded: DataFrame, size_seconds: int = 60) -> DataFrame:
    """What a window stream would drop at every allowed lateness that makes a difference.

    ``decoded`` is as for ``late_event_drops``. An event's need is the least delay
    in seconds at which it is still counted. One row for each need: ``delay_s``,
    the typed events that need more, and the revenue among them. Counts by need
    are summed from the longest one down, so one pass answers for all delays.
    """
    latest = decoded.groupBy("batch_id").agg(F.max("event_time").alias("latest"))
    # One row per trigger, so one task can order them. Late rows are dropped by the mark of the trigger before.
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -2)
    marks = latest.select("batch_id", F.unix_seconds(F.max("latest").over(earlier)).alias("_latest"))
    end = epoch_bucket(F.col("event_time"), size_seconds) + F.lit(size_seconds)
    need = F.greatest(F.coalesce(F.col("_latest") - end + F.lit(1), F.lit(0)), F.lit(0))
    bought = F.when(F.col("event_type") == F.lit(PURCHASE), F.col("price_cents"))
    needs = decoded.join(marks, "batch_id").groupBy(need.alias("delay_s")).agg(
        F.count("event_time").alias("_timed"),
        F.count(F.when(F.col("event_time").isNotNull(), F.col("event_type"))).alias("_events"),
        F.coalesce(F.sum(F.when(F.col("event_time").isNotNull(), bought)), F.lit(0)).alias("_value"),
    )
    # As many rows as there are different needs: seconds of the longest delay at most.
    longer = Window.orderBy(F.desc("delay_s")).rowsBetween(Window.unboundedPreceding, -1)
    return needs.where(F.col("_timed") > 0).select(
        "delay_s",
        F.coalesce(F.sum("_events").over(longer), F.lit(0)).alias("dropped_events"),
        F.coalesce(F.sum("_value").over(longer), F.lit(0)).cast("long").alias("dropped_value_in_cent"),
    )


def published_differences(log: DataFrame, topic: DataFrame, slice_chars: int = 17) -> DataFrame:
    """Values that ``log`` and ``topic`` (a ``value`` column each) hold a different number of times.

    Both sides are first compared by a fingerprint for each slice: the values that
    begin with the same characters, which for log lines are those of one minute.
    It does not depend on order. Only slices that differ are compared by value.
    """
    sides = log.select("value", F.lit(1).alias("_log"), F.lit(0).alias("_topic")).union(topic.select("value", F.lit(0), F.lit(1)))
    sides = sides.withColumn("_slice", F.substring("value", 1, slice_chars))
    sign = lambda side: F.sum(F.xxhash64("value").cast("decimal(38,0)") * F.col(side))
    slices = sides.groupBy("_slice").agg(*[F.sum(s).alias(f"n{s}") for s in ("_log", "_topic")], *[sign(s).alias(f"sign{s}") for s in ("_log", "_topic")])
    differing = slices.where("n_log != n_topic or sign_log != sign_topic").select("_slice")
    counts = sides.join(differing, "_slice", "left_semi").groupBy("value").agg(F.sum("_log").alias("in_log"), F.sum("_topic").alias("in_topic"))
    return counts.where("in_log != in_topic")


def unusual_hours(hourly: DataFrame, times: int = 3) -> DataFrame:
    """Hours with over ``times`` the usual number of events, or under a ``times``-th of it.

    ``hourly`` has a row for every hour (start_event_time, nr_of_events). Usual is
    the median of the hours at the same time of day.
    """
    at = F.hour("start_event_time").alias("_at")
    usual = hourly.groupBy(at).agg(F.median("nr_of_events").alias("usual_nr_of_events"))
    n, common = F.col("nr_of_events"), F.col("usual_nr_of_events")
    return hourly.select("*", at).join(usual, "_at").where((n > times * common) | (n * times < common)).select(
        F.col("start_event_time").alias("hour"), "nr_of_events", "usual_nr_of_events"
    )
