"""Row-level helpers for plans with expensive per-row expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, with each row's expressions evaluated once.

    Spark pushes a filter below the projection that defines the columns it
    tests and repeats the defining expressions inside the filter; for decoding
    and CSV parsing that doubles the work or worse. Filters cannot pass a
    generator, so the row goes through a one-element ``inline``: the
    projection below it is evaluated once per row, and later filters stay
    above it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
