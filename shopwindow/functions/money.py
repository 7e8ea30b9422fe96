"""Prices and amounts: exact decimal arithmetic, never floating point.

A price is text in currency units. Cents are the exact value times 100, rounded
half away from zero, as a 64-bit integer. Amounts go back through a decimal so
that 120005 cents print as 1200.05 with no rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# A plain two-decimal amount, the only form where deleting the point gives cents.
TWO_DECIMAL_AMOUNT = r"^-?[0-9]+\.[0-9]{2}\z"

# Room for 20 integer and 18 fractional digits.
PRICE_DECIMAL = "decimal(38,18)"

INT32_MIN, INT32_MAX = -2147483648, 2147483647


def strip_space(text: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def price_decimal(text: Column) -> Column:
    """Price text (outer white space ignored) as an exact decimal, else NULL."""
    t = strip_space(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(PRICE_DECIMAL))


# A plain amount with exactly two decimals, short enough for 64-bit cents.
_PLAIN_CENTS = r"^-?[0-9]{1,16}\.[0-9]{2}\z"


def price_to_cents(text: Column) -> Column:
    """Price text to 64-bit cents, rounded half away from zero; NULL if not a number.

    The common plain two-decimal form takes an exact integer path (the digits
    without the point); every other form goes through an exact decimal.
    """
    # The third decimal alone decides; with more of them the product would be rounded before its time.
    short = F.regexp_replace(strip_space(text), r"^([+-]?[0-9]+\.[0-9]{3})[0-9]+\z", "$1")
    general = F.round(price_decimal(short) * F.lit(100), 0).try_cast("long")
    plain = F.replace(text, F.lit("."), F.lit("")).try_cast("long")
    return F.when(text.rlike(_PLAIN_CENTS), plain).otherwise(general)


def point_deleted_cents(text: Column) -> Column:
    """Cents as a naive decimal-point deletion would read them.

    The text with every '.' removed, read as a whole number (optional sign and
    digits only); NULL if it is not one or does not fit a 32-bit integer.
    """
    t = F.replace(text, F.lit("."), F.lit(""))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int")).cast("long")


def cents_to_amount(cents: Column) -> Column:
    """Exact two-place currency amount of integer cents (120005 -> 1200.05)."""
    return (cents.cast("decimal(21,0)") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(20,2)")


def round_amount(total: Column) -> Column:
    """Round an exact decimal sum half away from zero to a two-place amount."""
    return F.round(total, 2).cast("decimal(20,2)")


def outside_int32(c: Column) -> Column:
    """True when the value does not fit a 32-bit signed integer."""
    return (c < F.lit(INT32_MIN)) | (c > F.lit(INT32_MAX))
