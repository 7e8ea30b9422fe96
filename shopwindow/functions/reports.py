"""Report text for stored windows and not-found warnings for orphan notices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwindow.functions.money import cents_to_amount
from shopwindow.functions.times import day_first_text

# Display labels of the five window measures, in report order.
MEASURE_LABELS = [
    "Number of events",
    "Number of items viewed",
    "Number of items put in cart",
    "Number of items sold",
    "Value of items sold",
]

# Labels are right-padded to this width before ': value'.
LABEL_WIDTH = 36

_REPORT_FORMAT = "Metrics for events from %s to %s:" + "".join(
    f"\n{label:<{LABEL_WIDTH}}: %s" for label in MEASURE_LABELS
)


def render_report(
    start: Column,
    end: Column,
    nr_of_events: Column,
    viewed: Column,
    cart: Column,
    sold: Column,
    cents: Column,
) -> Column:
    """Six lines: a heading with the window bounds, then the five measures.

    Counts print as integers, the value as an exact two-place amount, and a
    NULL measure as 'null'.
    """

    def shown(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("null"))

    return F.format_string(
        _REPORT_FORMAT,
        day_first_text(start),
        day_first_text(end),
        shown(nr_of_events),
        shown(viewed),
        shown(cart),
        shown(sold),
        shown(cents_to_amount(cents)),
    )


def render_orphan_warning(start: Column, end: Column) -> Column:
    """The not-found warning for a notice that names no stored version."""
    return F.format_string(
        "Metrics for events from %s to %s could not be found!",
        day_first_text(start),
        day_first_text(end),
    )
