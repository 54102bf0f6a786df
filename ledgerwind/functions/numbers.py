"""Numeric parsing and percentage helpers. Unparseable input returns null instead of raising an error."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

DIGITS = "[0-9]+"
PLAIN_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
SCIENTIFIC = PLAIN_DECIMAL + "(?:[eE][+-]?[0-9]+)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether `text` fully matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_digits(text: Column, integer_type: str, *, signed: bool = False) -> Column:
    """Parse an integer within the range of `integer_type`. A leading sign is allowed only if `signed` is true."""
    return F.when(
        matches(text, f"[+-]?{DIGITS}" if signed else DIGITS),
        text.try_cast(integer_type),
    )


def parse_money(text: Column, *, thousands_commas: bool = True) -> Column:
    """Parse a signed decimal without an exponent, rounding half-up to cents."""
    number = _strip_commas(text) if thousands_commas else text
    return F.when(matches(number, PLAIN_DECIMAL), number.try_cast(MONEY))


def parse_float(text: Column) -> Column:
    """Parse a signed decimal with optional thousands separators and exponent as a 32-bit float."""
    number = _strip_commas(text)
    return F.when(matches(number, SCIENTIFIC), number.try_cast("float"))


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero.

    Casts to double because Spark keeps only six decimal places when dividing high-precision decimals.
    """
    return F.try_divide((part * 100).cast("double"), total.cast("double"))


def meets_min_percentage(part: Column, total: Column, min_percent: float) -> Column:
    """Check whether `percentage(part, total)` is at least `min_percent`, cross-multiplying to avoid rounding error."""
    scaled_part = part * 100
    threshold = total * F.lit(Decimal(str(min_percent)))
    return F.when(total > 0, scaled_part >= threshold).when(
        total < 0, scaled_part <= threshold
    )


def _strip_commas(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit(""))
