"""The job runner finds every job and writes a result."""

from __future__ import annotations

from counterflow.plans.__main__ import jobs, main


def test_runner_lists_jobs_and_writes(spark, small_dir, scratch_dir):
    found = jobs()
    assert {"rolling_incidence", "load_district_archives", "period_diff_28", "register_views"} <= set(found)
    assert "readings" not in found and "progress" not in found
    main(["trailing_totals_7", small_dir, f"{scratch_dir}/out"])
    assert spark.read.parquet(f"{scratch_dir}/out").count() == found["trailing_totals_7"](spark, small_dir).count()
