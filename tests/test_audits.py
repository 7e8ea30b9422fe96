"""Audits checked against brute force: prefix maxima, quantile ranks, CSV re-reading."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

from helpers import messages, quoted
from shopwindow.operators import scans
from shopwindow.operators.audits import lateness_quantiles, shifted_field_messages
from shopwindow.operators.decode import decode_messages, message_lines


def test_prior_max_matches_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(scans, "MIN_BLOCK", 7)
    monkeypatch.setattr(scans, "MAX_BLOCKS", 13)
    rng = random.Random(5)
    keys = rng.sample(range(1, 400), 150)
    rows = [(k, rng.choice([None, rng.randint(0, 50)])) for k in keys]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.prior_max for r in scans.prior_max(spark, df, "k", "v").collect()}
    for k, _ in rows:
        earlier = [v for kk, v in rows if kk < k and v is not None]
        assert got[k] == (max(earlier) if earlier else None)


def test_quantiles_are_real_lags_within_the_rank_tolerance(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    lags = [rng.choice([rng.randint(0, 2000), rng.randint(60_000, 7_200_000)]) for _ in range(3000)]
    payloads, broker = [], []
    for i, lag in enumerate(lags):
        t = base + dt.timedelta(seconds=i)
        payloads.append(quoted(f"{t:%Y-%m-%d %H:%M:%S} UTC,view,1,,,,1.00,s"))
        broker.append(t + dt.timedelta(milliseconds=lag))
    decoded = decode_messages(messages(spark, payloads, broker), keep=("broker_time",))
    r = lateness_quantiles(decoded).first()
    ordered = sorted(lags)
    n = len(ordered)
    assert r.events == n
    for q, v in zip([0.5, 0.9, 0.99, 0.999], [r.p50_ms, r.p90_ms, r.p99_ms, r.p999_ms]):
        ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert ranks, f"{v} is not an observed lag"
        assert min(abs(rk - q * n) for rk in ranks) <= 0.001 * n + 1


def test_shifted_fields_match_a_csv_reader(spark):
    # Made-up log lines: some with quoted commas and quotes, some plain.
    lines = [
        '2026-03-01 00:00:01 UTC,view,1,2,a.b,"brand, inc",1.00,5,s',
        '2026-03-01 00:00:02 UTC,view,1,2,a.b,"say ""hi"" co",1.00,5,s',
        '2026-03-01 00:00:03 UTC,purchase,,2,"x,y",b,2.50,5,s',
        "2026-03-01 00:00:04 UTC,view,1,2,,b,1.00,5,s",
        '2026-03-01 00:00:05 UTC,"cart",7,2,,b,3.00',
    ]
    df = message_lines(messages(spark, [quoted(x) for x in lines]))
    got = {r.offset: (r.split_price, r.csv_price) for r in shifted_field_messages(df).collect()}
    expected = {}
    for i, line in enumerate(lines):
        split = line.split(",")
        parsed = next(csv.reader(io.StringIO(line)))

        def at(fields, p):
            return fields[p] if p < len(fields) else None

        if any(at(split, p) != at(parsed, p) for p in (1, 2, 6)):
            expected[i] = (at(split, 6), at(parsed, 6))
    assert got == expected


def test_out_of_order_lines(spark):
    from helpers import log_rows
    from shopwindow.operators.audits import out_of_order_lines

    log = log_rows(spark, [("2026-03-01 00:00:10 UTC", "view", "1", "1.00"),
                           ("2026-03-01 00:00:05 UTC", "view", "1", "1.00"),
                           ("bad", "view", "1", "1.00"),
                           ("2026-03-01 00:00:20 UTC", "view", "1", "1.00"),
                           ("2026-03-01 00:00:20 UTC", "view", "1", "1.00"),
                           ("2026-03-01 00:00:01 UTC", "view", "1", "1.00")])
    got = [(r.line_no, r.behind_s) for r in out_of_order_lines(spark, log).orderBy("line_no").collect()]
    assert got == [(2, 5), (6, 19)]
