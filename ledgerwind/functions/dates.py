"""Date parsing and time-zone-aware extraction of timestamp components."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import matches
from ledgerwind.functions.text import as_column

UTC = "UTC"

_ISO_INSTANT = "yyyy-MM-dd['T'HH:mm[:ss[.SSSSSSSSS]]]XXX"
_CALENDAR_PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "hour": F.hour,
    "minute": F.minute,
}


def to_local_timestamp(timestamp: Column | str, time_zone: str = UTC) -> Column:
    """Convert a timestamp to local time in `time_zone`, returned as TIMESTAMP_NTZ."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return (
        utc_ntz
        if time_zone == UTC
        else F.convert_timezone(F.lit(UTC), F.lit(time_zone), utc_ntz)
    )


def to_local_date(timestamp: Column | str, time_zone: str = UTC) -> Column:
    """Return the date of a timestamp in `time_zone`."""
    if time_zone == UTC:
        return F.date_from_unix_date(period_number(timestamp, 86_400).cast("int"))
    return to_local_timestamp(timestamp, time_zone).cast("date")


def extract_calendar_parts(
    timestamp: Column | str, parts: Sequence[str], time_zone: str = UTC
) -> dict[str, Column]:
    """Extract the requested parts (year, month, day, hour, minute) in `time_zone` as a dict for `withColumns`."""
    local_timestamp = to_local_timestamp(timestamp, time_zone)
    return {part: _CALENDAR_PARTS[part](local_timestamp) for part in parts}


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of `period_seconds` between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def parse_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds (one to ten digits) into a timestamp."""
    return F.when(
        matches(text, "[0-9]{1,10}"), F.timestamp_seconds(text.try_cast("bigint"))
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    pattern = F.lit(_ISO_INSTANT)
    return F.coalesce(
        F.try_to_timestamp(text, pattern),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), pattern),
    )


def parse_date(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse a date using the first matching Spark date pattern in `formats`, or return null if none match.

    Defaults to the two formats used in payment files: month/day/year and day-month-year,
    with a four-digit year and optional zero padding.
    """
    text = as_column(text)
    if formats:
        return F.coalesce(*(F.try_to_date(text, pattern) for pattern in formats))
    return F.when(
        matches(text, r"[0-9]{1,2}([-/])[0-9]{1,2}\1(?!0000)[0-9]{4}"),
        to_local_date(_parse_raw_date(text)),
    )


@dataclass(frozen=True)
class DateRepair:
    """Payment date parser that substitutes `fallback` when the year is out of range.

    Dates consist of three integers: day-month-year or month/day/year. The third integer is
    range-checked before the date is built, so ISO dates and two-digit years also get the fallback.
    """

    first_year: int = 2013
    last_year: int = 2017
    fallback: datetime.date = datetime.date(2015, 1, 1)

    def parse(self, text: Column) -> Column:
        """Parse a date as midnight UTC. Return null for empty or malformed text, or an invalid calendar date."""
        fallback = _make_utc_midnight(
            *(F.lit(part) for part in self.fallback.timetuple()[:3])
        )
        return F.when(
            _has_date_format(text),
            F.when(self._is_plausible(text), _parse_raw_date(text)).otherwise(fallback),
        )

    def outcome(self, text: Column) -> Column:
        """Classify the result of `parse` as "empty", "unreadable", "replaced", "impossible" or "kept"."""
        return (
            F.when(text.isNull() | (text == ""), "empty")
            .when(~_has_date_format(text), "unreadable")
            .when(~self._is_plausible(text), "replaced")
            .when(_parse_raw_date(text).isNull(), "impossible")
            .otherwise("kept")
        )

    def _is_plausible(self, text: Column) -> Column:
        return (
            _extract_date_part(text, F.lit(3))
            .isin(*range(self.first_year, self.last_year + 1))
            .eqNullSafe(True)
        )


def _has_date_format(text: Column) -> Column:
    return matches(text, r"[0-9]+([-/])[0-9]+\1[0-9]+")


def _extract_date_part(text: Column, position: Column) -> Column:
    return F.split_part(
        F.replace(text, F.lit("-"), F.lit("/")), F.lit("/"), position
    ).try_cast("int")


def _parse_raw_date(text: Column) -> Column:
    month_position = F.when(text.contains("-"), 2).otherwise(1)
    return _make_utc_midnight(
        _extract_date_part(text, F.lit(3)),
        _extract_date_part(text, month_position),
        _extract_date_part(text, 3 - month_position),
    )


def _make_utc_midnight(year: Column, month: Column, day: Column) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp(year, month, day, zero, zero, zero, F.lit(UTC))
