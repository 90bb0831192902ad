"""Store updates from the command line: a second run adds nothing, and a report replaces its own day only."""

from __future__ import annotations

import os
from datetime import date, datetime

from counterflow.streaming.__main__ import main
from tests.test_streaming import _archive, _day, _delivery, _land


def _counts(spark, store: str, *tables: str) -> list[int]:
    return [spark.read.parquet(f"{store}/{table}").count() for table in tables]


def test_district_update_twice(spark, scratch_dir):
    landing, store = os.path.join(scratch_dir, "landing"), f"{scratch_dir}/store"
    # A made-up archive of eight days for a made-up district.
    _land(landing, "data (1).zip", _archive([_day(1, "Nord", d, 10 * d) for d in range(1, 9)]), datetime(2021, 3, 9, 9))
    for _ in range(2):
        main(["districts", store, "--landing", landing])
        assert _counts(spark, store, "district_counts", "district_audit") == [8, 1]
    assert spark.read.parquet(f"{store}/incidence").count() > 0


def test_progress_update_and_reports_twice(spark, scratch_dir):
    landing, store = os.path.join(scratch_dir, "deliveries"), f"{scratch_dir}/store"
    # A made-up delivery: March of a made-up region.
    march = [(f"2021-03-{d:02d}T23:59:59+00:00", 1, 1000, 10 * d) for d in range(1, 32)]
    _land(landing, "timeline.csv", _delivery(march), datetime(2021, 4, 1, 10))
    for _ in range(2):
        main(["progress", store, "--landing", landing])
        assert _counts(spark, store, "progress_rows", "published_reports") == [31, 1]
    for as_of in ("2021-04-01T12:00", "2021-03-31T12:00", "2021-04-01T12:00"):
        main(["report", store, "--as-of", as_of])
    days = [row.report_day for row in spark.read.parquet(f"{store}/daily_reports").collect()]
    assert sorted(days) == [date(2021, 3, 30), date(2021, 3, 31)]


def test_all_in_one_job(spark, scratch_dir):
    """Both feeds and the report, after an update of the districts alone; a second run adds nothing."""
    landing, store = os.path.join(scratch_dir, "landing"), f"{scratch_dir}/store"
    # Made-up files: eight days of a district, March of a region.
    _land(f"{landing}/districts", "data (1).zip", _archive([_day(1, "Nord", d, 10 * d) for d in range(1, 9)]), datetime(2021, 3, 9, 9))
    march = [(f"2021-03-{d:02d}T23:59:59+00:00", 1, 1000, 10 * d) for d in range(1, 32)]
    _land(f"{landing}/progress", "timeline.csv", _delivery(march), datetime(2021, 4, 1, 10))
    main(["districts", store, "--landing", f"{landing}/districts"])
    for _ in range(2):
        main(["all", store, "--landing", landing, "--as-of", "2021-04-01T12:00"])
        assert _counts(spark, store, "district_counts", "district_audit", "progress_rows", "daily_reports") == [8, 1, 31, 1]
