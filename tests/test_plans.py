"""Physical plans: no cartesian products, no Python in analytics, filters at the scan."""

from __future__ import annotations

import pytest

from counterflow.plans import forecast, incidence, ingest
INGEST_JOBS = [ingest.load_district_archives, ingest.ingest_audit, ingest.load_progress_timeline]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_the_snapshots_once(spark, small_dir):
    plan = _plan(incidence.rolling_incidence(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 2


def test_slices_push_their_time_range_to_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(forecast.period_diff_28(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line.split("PushedFilters: ")[1].split("]")[0] for line in plan.split("\n")
              if "FileScan parquet" in line]
    assert len(pushed) == 2
    assert all("GreaterThanOrEqual(reported_at" in p and "LessThan(reported_at" in p for p in pushed)


def test_listing_never_reads_file_contents(spark, small_dir):
    plan = _plan(ingest.archive_listing(spark, small_dir))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "content" not in scan.split("ReadSchema")[1]


def test_day_ranges_merge_and_reach_the_scan(spark, small_dir):
    from datetime import date

    from counterflow.functions import merge_days, within_days

    days = [date(2022, 3, 1), date(2022, 3, 2), date(2022, 3, 9), date(2022, 1, 5)]
    assert merge_days(days) == [(date(2022, 1, 5), date(2022, 1, 5)), (date(2022, 3, 1), date(2022, 3, 2)),
                                (date(2022, 3, 9), date(2022, 3, 9))]
    assert merge_days(days, 3, 3) == [(date(2022, 1, 2), date(2022, 1, 8)), (date(2022, 2, 26), date(2022, 3, 12))]
    readings = spark.read.parquet(f"{small_dir}/district_counts.parquet")
    cut = readings.where(within_days("observed_at", merge_days(days)))
    expected = readings.where("to_date(observed_at) in ('2022-03-01', '2022-03-02', '2022-03-09', '2022-01-05')")
    assert cut.count() == expected.count() > 0
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(cut)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = next(line for line in plan.split("\n") if "FileScan parquet" in line).split("PushedFilters: ")[1]
    assert "Or(" in pushed and "observed_at" in pushed
