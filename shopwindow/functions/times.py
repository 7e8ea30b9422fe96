"""Event-time parsing, UTC bucketing and report-time text.

Buckets are computed from epoch seconds so they do not depend on the session
time zone; text formatting relies on the session being pinned to UTC
(``shopwindow.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The log's time format: 'yyyy-MM-dd HH:mm:ss UTC', nothing more, nothing less.
LOG_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z"

# An ISO-8601 instant with a 'T', optional fraction and a Z or +hh:mm zone.
ISO_INSTANT_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

DAY_FIRST = "dd/MM/yyyy HH:mm:ss"
ISO_MILLIS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_event_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss UTC' to a timestamp read as UTC; anything else is NULL.

    After the exact format check the text is cast as it is: the cast reads the
    ' UTC' suffix as the zone, whatever the session zone, and rejects
    impossible dates and times (NULL, not an error).
    """
    return F.when(text.rlike(LOG_TIME_TEXT), text.try_cast("timestamp"))


def parse_iso_instant(text: Column) -> Column:
    """An ISO-8601 date-time with 'T' and a zone to the instant it names, else NULL."""
    return F.when(text.rlike(ISO_INSTANT_TEXT), text.try_cast("timestamp"))


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Start (epoch seconds) of the epoch-aligned bucket of ``seconds`` holding ``ts``.

    ``ts`` is referenced once, so an expensive time expression is evaluated once.
    """
    return (F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds)).cast("long")


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned UTC bucket of ``seconds`` holding ``ts``."""
    return F.timestamp_seconds(epoch_bucket(ts, seconds))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return bucket_start(ts, 3600)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def diff_truncated(later: Column, earlier: Column, unit_micros: int) -> Column:
    """Whole units of ``later - earlier`` truncated toward zero (may be negative)."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.call_function("div", diff, F.lit(unit_micros))


def day_first_text(ts: Column) -> Column:
    """'dd/MM/yyyy HH:mm:ss' in UTC, as printed in reports."""
    return F.date_format(ts, DAY_FIRST)


def iso_millis_text(ts: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss.SSSZ' in UTC, as carried by notifications."""
    return F.date_format(ts, ISO_MILLIS_UTC)
