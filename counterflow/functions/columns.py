"""Scalar column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python per row.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
# Instants of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999999Z, the range of
# timestamps the engine represents.
MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000
MAX_TIMESTAMP_MICROS = 253_402_300_799_999_999

INTEGER_TEXT = r"^[ \t]*([+-]?[0-9]+)[ \t]*$"
DECIMAL_TEXT = r"^[ \t]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$"
# Fractions of any length are accepted and kept to the microsecond.
LOCAL_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
ZONED_TIME_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
                   r"(Z|[+-][0-9]{2}:[0-9]{2})$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: Column | str) -> Column:
    """Round a double to the nearest integer, ties to even (1562.5 -> 1562)."""
    return F.rint(_col(c))


def int_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncated toward zero; NULL when the divisor is 0 or NULL."""
    return F.call_function("div", numerator, F.when(denominator != 0, denominator))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Fractional division; NULL when the divisor is 0 or NULL."""
    return numerator.cast("double") / F.when(denominator != 0, denominator).cast("double")


def decimal_comma(c: Column | str) -> Column:
    """Read the first ',' of a published number as a decimal point."""
    return F.regexp_replace(_col(c), r"^([^,]*),", "$1.")


def parse_integer(text: Column | str) -> Column:
    """Integer text (optional sign, blanks around it) as a 64-bit value, else NULL."""
    # try_cast turns other text, here '', and values beyond 64 bits into NULL instead of failing the task.
    return F.regexp_extract(_col(text), INTEGER_TEXT, 1).try_cast("bigint")


def parse_decimal(text: Column | str) -> Column:
    """Finite decimal text (optional exponent, blanks around it) as a double, else NULL."""
    return finite(parse_double(text))


def parse_double(text: Column | str) -> Column:
    """As ``parse_decimal``, but numbers beyond the range of doubles are infinite."""
    return F.regexp_extract(_col(text), DECIMAL_TEXT, 1).try_cast("double")


def finite(value: Column | str) -> Column:
    """The value, or NULL if it is infinite."""
    return F.when(F.abs(_col(value)) != float("inf"), _col(value))


def parse_local_time(text: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.fff]`` without zone as a timestamp_ntz, else NULL."""
    t = _col(text)
    return F.when(t.rlike(LOCAL_TIME_TEXT), t.try_cast("timestamp_ntz"))


def parse_zoned_time(text: Column | str) -> Column:
    """ISO time with an offset (``+02:00`` or ``Z``) as an instant, else NULL."""
    t = _col(text)
    return F.when(t.rlike(ZONED_TIME_TEXT), t.try_cast("timestamp"))


def epoch_wall_clock() -> Column:
    """1970-01-01 00:00:00 as a timestamp without zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_micros(ntz: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, i.e. the time read as UTC."""
    return F.timestamp_diff("MICROSECOND", epoch_wall_clock(), _col(ntz))


def at_utc(ts: Column | str) -> Column:
    """The wall-clock time in UTC at an instant, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch_wall_clock())


def wall_clock(text: str) -> Column:
    """A timestamp_ntz literal from ``YYYY-MM-DD HH:MM:SS`` text."""
    return F.lit(text).cast("timestamp_ntz")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def day_of(ts: Column | str, tz: str | None = None) -> Column:
    """Calendar day of a timestamp, independent of the session time zone.

    For timestamp_ntz values ``tz`` is left out: the wall-clock date is taken as
    written. For instants, ``tz`` names the zone whose calendar counts.
    """
    c = _col(ts)
    if tz is None:
        return F.to_date(c)
    if tz.upper() == "UTC":
        return utc_day(c)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), at_utc(c)))


def instant_micros(value: datetime) -> int:
    """Microseconds since the epoch of an aware datetime (naive means UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def add_fractional_days(start_micros: int | Column, days: Column) -> Column:
    """``start + days x 24 hours`` with the fraction kept, truncated to the second.

    NULL when ``days`` is NULL or the result leaves the years 1 to 9999.
    """
    start = F.lit(start_micros) if isinstance(start_micros, int) else start_micros
    offset = days.cast("double") * MICROS_PER_DAY
    # Bound the offset before the cast so that huge estimates become NULL, not errors.
    in_range = offset.between(float(MIN_TIMESTAMP_MICROS) * 2, float(MAX_TIMESTAMP_MICROS) * 2)
    micros = start + F.when(in_range, offset.cast("bigint"))
    seconds = F.floor(micros / 1_000_000).cast("bigint")
    inside = micros.between(MIN_TIMESTAMP_MICROS, MAX_TIMESTAMP_MICROS)
    return F.when(inside, F.timestamp_seconds(seconds))


def format_day(c: Column | str) -> Column:
    """Day-first date text, ``dd.MM.yyyy``."""
    return F.date_format(_col(c), "dd.MM.yyyy")


def format_minute(c: Column | str) -> Column:
    """Day-first date and time text, ``dd.MM.yyyy HH:mm``."""
    return F.date_format(_col(c), "dd.MM.yyyy HH:mm")


def utc_bounds_of_local_days(first: date, last: date, tz: str = "UTC") -> tuple[datetime, datetime]:
    """UTC instants spanning the local days ``first`` to ``last`` in ``tz``.

    Used to add a plain range predicate on a timestamp column next to an exact
    per-day test, so that Parquet row-group statistics can skip data.
    """
    zone = ZoneInfo(tz)
    start = datetime.combine(first, time(0), zone).astimezone(timezone.utc)
    end = datetime.combine(last + timedelta(days=1), time(0), zone).astimezone(timezone.utc)
    return start.replace(tzinfo=None), end.replace(tzinfo=None)


def empty_to_null(c: Column | str) -> Column:
    """An empty field of any type is stored as NULL."""
    return F.nullif(_col(c), F.lit(""))


def age_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar days from ``earlier`` to ``later`` (dates or wall-clock times)."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier)))


def elapsed(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed time between two instants, as a day-to-second interval."""
    return _col(later) - _col(earlier)


def render(template: str, *columns: Column | str) -> Column:
    """Fill a ``printf``-style text template with column values."""
    return F.format_string(template, *[_col(c) for c in columns])


def merge_days(days: list[date], pad_before: int = 0, pad_after: int = 0) -> list[tuple[date, date]]:
    """Sorted, merged ``(first, last)`` day ranges covering each day widened by the pads."""
    ranges: list[tuple[date, date]] = []
    for d in sorted(set(days)):
        first, last = d - timedelta(days=pad_before), d + timedelta(days=pad_after)
        if ranges and first <= ranges[-1][1] + timedelta(days=1):
            ranges[-1] = (ranges[-1][0], max(ranges[-1][1], last))
        else:
            ranges.append((first, last))
    return ranges


def within_days(ts: Column | str, ranges: list[tuple[date, date]]) -> Column:
    """Wall-clock ``ts`` falls on one of the day ranges; plain range tests that reach Parquet."""
    tests = [(_col(ts) >= wall_clock(f"{first.isoformat()} 00:00:00"))
             & (_col(ts) < wall_clock(f"{(last + timedelta(days=1)).isoformat()} 00:00:00"))
             for first, last in ranges]
    if not tests:
        return F.lit(False)
    condition = tests[0]
    for test in tests[1:]:
        condition = condition | test
    return condition


def within_local_days(ts: Column | str, ranges: list[tuple[date, date]], tz: str = "UTC") -> Column:
    """An instant falls on one of the day ranges of ``tz``; plain range tests that reach Parquet."""
    condition = F.lit(False)
    for first, last in ranges:
        start, end = (F.timestamp_micros(F.lit(instant_micros(bound))) for bound in utc_bounds_of_local_days(first, last, tz))
        condition = condition | ((_col(ts) >= start) & (_col(ts) < end))
    return condition


def on_days(day: Column | str, ranges: list[tuple[date, date]]) -> Column:
    """A date column falls on one of the day ranges (partition pruning on a ``day`` column)."""
    tests = [_col(day).between(F.lit(first), F.lit(last)) for first, last in ranges]
    if not tests:
        return F.lit(False)
    condition = tests[0]
    for test in tests[1:]:
        condition = condition | test
    return condition
