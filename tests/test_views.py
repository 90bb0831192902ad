"""Registered views answer SQL the same way the jobs do."""

from __future__ import annotations

from counterflow.plans import forecast, incidence
from counterflow.plans.views import register_views
from tests.oracle import assert_same_rows


def test_views_are_registered_and_match_jobs(spark, small_dir):
    counts = {r.view: r.rows for r in register_views(spark, small_dir).collect()}
    assert len(counts) == 18
    assert counts["rolling_incidence"] == incidence.rolling_incidence(spark, small_dir).count()
    assert_same_rows(spark.sql("SELECT * FROM trailing_totals_7").toPandas(),
                     incidence.trailing_totals_7(spark, small_dir).toPandas())
    from_view = spark.sql(
        "SELECT region_id, reported_at, reported_at_diff, doses_est_date, doses_pct_est_date, started_est_date, "
        "started_pct_est_date, completed_est_date, completed_pct_est_date FROM completion_dates_28")
    assert_same_rows(from_view.toPandas(), forecast.completion_dates_28(spark, small_dir).toPandas())
