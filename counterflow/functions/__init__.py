"""Column expressions shared by the operators; all run inside the JVM."""

from counterflow.functions.columns import (
    add_fractional_days,
    age_days,
    at_utc,
    day_of,
    decimal_comma,
    elapsed,
    empty_to_null,
    finite,
    format_day,
    format_minute,
    instant_micros,
    int_div,
    merge_days,
    on_days,
    parse_decimal,
    parse_double,
    parse_integer,
    parse_local_time,
    parse_zoned_time,
    render,
    round_even,
    safe_divide,
    utc_bounds_of_local_days,
    utc_day,
    wall_clock,
    wall_clock_micros,
    within_days,
    within_local_days,
)

__all__ = [
    "add_fractional_days", "age_days", "at_utc", "day_of", "decimal_comma", "elapsed", "empty_to_null", "finite",
    "format_day", "format_minute", "render",
    "instant_micros", "int_div", "parse_decimal", "parse_double", "parse_integer", "parse_local_time",
    "parse_zoned_time", "round_even", "safe_divide", "utc_bounds_of_local_days",
    "utc_day", "wall_clock", "wall_clock_micros", "merge_days", "on_days", "within_days", "within_local_days",
]
