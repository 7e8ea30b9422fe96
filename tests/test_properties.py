"""Property tests of the core column functions against Python's own implementations."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopwindow.functions.encode import csv_line, json_string_literal
from shopwindow.functions.money import price_to_cents
from shopwindow.functions.times import parse_event_time

prices = st.builds(
    lambda sign, whole, frac: f"{sign}{whole}{'.' + frac if frac else ''}",
    st.sampled_from(["", "-", "+"]),
    st.integers(min_value=0, max_value=10**12).map(str),
    st.one_of(st.just(""), st.text(alphabet="0123456789", min_size=1, max_size=6)),
)


def expected_cents(text: str):
    cents = (Decimal(text) * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return int(cents)


@settings(max_examples=30, deadline=None)
@given(st.lists(prices, min_size=1, max_size=20))
def test_cents_are_exact_and_round_half_away_from_zero(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r.c for r in df.select(price_to_cents(F.col("p")).alias("c")).collect()]
    assert got == [expected_cents(t) for t in texts]


times = st.builds(
    lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d} UTC",
    st.integers(1970, 2100), st.integers(1, 13), st.integers(1, 31),
    st.integers(0, 24), st.integers(0, 59), st.integers(0, 60),
)


def expected_seconds(text: str):
    try:
        t = dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int(t.timestamp())


@settings(max_examples=30, deadline=None)
@given(st.lists(times, min_size=1, max_size=20))
def test_times_parse_exactly_when_the_calendar_allows(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(F.unix_seconds(parse_event_time(F.col("t"))).alias("s")).collect()]
    assert got == [expected_seconds(t) for t in texts]


fields = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(fields, fields, fields), min_size=1, max_size=10))
def test_rendered_lines_decode_back(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    rendered = df.select(
        json_string_literal(csv_line([F.col("a"), F.col("b"), F.col("c")])).alias("v")
    ).collect()
    for (a, b, c), r in zip(rows, rendered):
        line = json.loads(r.v)
        assert next(csv.reader(io.StringIO(line, newline=""))) == [x or "" for x in (a, b, c)]
