"""Scalar column expressions on edge values."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from counterflow.functions import (
    add_fractional_days,
    age_days,
    decimal_comma,
    empty_to_null,
    format_day,
    format_minute,
    instant_micros,
    int_div,
    parse_decimal,
    parse_integer,
    parse_local_time,
    parse_zoned_time,
    render,
    round_even,
)
from counterflow.operators.ingest import conform_district_records


def _one(spark, column):
    return spark.range(1).select(column.alias("v")).first().v


def test_integer_and_decimal_parsing(spark):
    texts = ["12", " -7 ", "+5", "1.0", "abc", "", "99999999999999999999", "1e3", "\t3\t"]
    got = [_one(spark, parse_integer(F.lit(t))) for t in texts]
    assert got == [12, -7, 5, None, None, None, None, None, 3]
    decimals = ["12,5", "1.25", "-0.5", ".5", "1e3", "inf", "NaN", "1,2,3", "k.A."]
    got = [_one(spark, parse_decimal(decimal_comma(F.lit(t)))) for t in decimals]
    assert got == [12.5, 1.25, -0.5, 0.5, 1000.0, None, None, None, None]


def test_time_parsing(spark):
    assert _one(spark, parse_local_time(F.lit("2022-05-01T08:00:00.5"))) == datetime(2022, 5, 1, 8, 0, 0, 500000)
    assert _one(spark, parse_local_time(F.lit("2022-02-30T08:00:00"))) is None
    assert _one(spark, parse_local_time(F.lit("2022-05-01 08:00:00"))) is None
    zoned = _one(spark, F.unix_micros(parse_zoned_time(F.lit("2022-05-01T23:59:59+02:00"))))
    assert zoned == instant_micros(datetime(2022, 5, 1, 21, 59, 59, tzinfo=timezone.utc))
    assert _one(spark, parse_zoned_time(F.lit("2022-05-01T23:59:59"))) is None


def test_arithmetic_helpers(spark):
    assert _one(spark, round_even(F.lit(1562.5))) == 1562.0
    assert _one(spark, round_even(F.lit(1563.5))) == 1564.0
    assert [_one(spark, int_div(F.lit(a), F.lit(b))) for a, b in [(7, 2), (-7, 2), (5, 0)]] == [3, -3, None]
    start = instant_micros(datetime(2021, 5, 1, 12, tzinfo=timezone.utc))
    assert _one(spark, F.unix_micros(add_fractional_days(start, F.lit(86.545455)))) == instant_micros(
        datetime(2021, 7, 27, 1, 5, 27, tzinfo=timezone.utc))
    assert _one(spark, add_fractional_days(start, F.lit(1e9))) is None
    assert _one(spark, add_fractional_days(start, F.lit(None).cast("double"))) is None


def test_text_and_date_helpers(spark):
    assert _one(spark, empty_to_null(F.lit(""))) is None
    assert _one(spark, empty_to_null(F.lit("x"))) == "x"
    assert _one(spark, age_days(F.lit(date(2021, 3, 1)), F.lit(date(2021, 2, 1)))) == 28
    assert _one(spark, format_day(F.lit(date(2021, 7, 26)))) == "26.07.2021"
    assert _one(spark, format_minute(F.lit("2021-07-26 09:05:00").cast("timestamp_ntz"))) == "26.07.2021 09:05"
    assert _one(spark, render("%s has %d", F.lit("Nord"), F.lit(3))) == "Nord has 3"


def test_district_fields_are_parsed_once(spark):
    """The checks and the result use the parsed values; parsing every field again for each of them took most of a load."""
    texts = ["area_name_text", "total_text", "rate_text", "area_id_text", "observed_at_text"]
    records = spark.range(1).select(
        F.lit("p").alias("path"), F.col("id").alias("record_no"), F.lit("b").alias("batch_id"),
        *[F.col("id").cast("string").alias(c) for c in texts], F.array().cast("array<string>").alias("extra_columns"))
    plan = conform_district_records(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 3
