"""Compare a Spark job's rows with its DuckDB reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

VIEWS = ["shop_log", "shop_messages", "shop_batches", "metric_versions", "metric_notices", "events"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{tables_dir}/{v}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, Decimal):
        return ("num", str(v.normalize()) if v == v.to_integral_value() else str(v.normalize()))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(Decimal(v).normalize()))
    if isinstance(v, float):
        return ("num", str(Decimal(repr(v)).normalize()))
    if isinstance(v, (bytes, bytearray)):
        return ("bin", bytes(v))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("v", v)


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    """True when both sides have the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: spark {got_cols} vs sql {cols}"
    got = normalise(spark_df.collect())
    want = normalise(expected)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra = list((got - want).elements())[:5]
    missing = list((want - got).elements())[:5]
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
        f"only in spark: {extra}; only in sql: {missing}"
    )
