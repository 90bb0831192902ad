"""Forecast and progress jobs over the stored progress timeline.

``AS_OF`` is the instant of the daily report run these jobs reproduce; "now"
is the UTC day before it. All operators take ``as_of`` and ``tz`` explicitly.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterflow.operators import forecast as fc
from counterflow.operators import progress as pg
from counterflow.operators import saturation
from counterflow.schemas import NATIONAL_REGION_ID
from counterflow.sources.tables import PROGRESS_HISTORY, PROGRESS_ROWS, read_table

AS_OF = datetime(2022, 6, 1, 12, 0, 0, tzinfo=timezone.utc)
TZ = "UTC"
# Backtests start once 28 days of history exist and stop a week before the report day.
BACKTEST_FIRST_DAY = date(2022, 2, 1)
BACKTEST_LAST_DAY = date(2022, 5, 24)
TREND_FIRST_DAY = date(2022, 5, 3)
TREND_LAST_DAY = date(2022, 5, 31)

ESTIMATE_DAYS = [f"{m}_est_days" for m in fc.ESTIMATE_MEASURES]
ESTIMATE_DATES = [f"{m}_est_date" for m in fc.ESTIMATE_MEASURES]


def _progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROGRESS_ROWS)


def progress_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of yesterday, 8 and 29 days ago in long form: the comparison inputs."""
    rows = _progress(spark, tables_dir)
    parts = [fc.snapshot_long(rows, days_back, AS_OF, TZ).select(
        F.lit(days_back).alias("days_back"), "reported_at", "region_id", "region_name", "measure", "value")
        for days_back in (0, 7, 28)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _period_diff_long(spark: SparkSession, tables_dir: str, days: int) -> DataFrame:
    return fc.period_diff_measures(_progress(spark, tables_dir), days, AS_OF, TZ)


def period_diff_7(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measure of each region now and its gain over 7 days, in long form."""
    return _period_diff_long(spark, tables_dir, 7)


def period_diff_28(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measure of each region now and its gain over 28 days, in long form."""
    return _period_diff_long(spark, tables_dir, 28)


def _estimates(spark: SparkSession, tables_dir: str, days: int) -> DataFrame:
    return fc.estimates(_progress(spark, tables_dir), days, AS_OF, TZ)


def days_to_target_7(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days until each count and share reaches its target at the 7-day pace."""
    return _estimates(spark, tables_dir, 7).select("region_id", "reported_at", "reported_at_diff", *ESTIMATE_DAYS)


def days_to_target_28(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days until each count and share reaches its target at the 28-day pace."""
    return _estimates(spark, tables_dir, 28).select("region_id", "reported_at", "reported_at_diff", *ESTIMATE_DAYS)


def _completion(spark: SparkSession, tables_dir: str, days: int) -> DataFrame:
    return fc.completion_dates(_estimates(spark, tables_dir, days), AS_OF)


def completion_dates_7(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion dates of the 7-day estimates, counted from the report time."""
    return _completion(spark, tables_dir, 7).select("region_id", "reported_at", "reported_at_diff", *ESTIMATE_DATES)


def completion_dates_28(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion dates of the 28-day estimates, counted from the report time."""
    return _completion(spark, tables_dir, 28).select("region_id", "reported_at", "reported_at_diff", *ESTIMATE_DATES)


def select_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five figures of the national forecast page (region 10)."""
    return fc.select_regions(_completion(spark, tables_dir, 28), [NATIONAL_REGION_ID])


def progress_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reached, remaining, gain per day, days left and completion date per region and measure."""
    return fc.progress_summary(_progress(spark, tables_dir), 28, AS_OF, TZ)


def freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each region's 7- and 28-day forecasts can be published today."""
    return fc.freshness(_progress(spark, tables_dir), AS_OF, TZ)


def publish_forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 28-day first-dose completion forecast of every region for the report day."""
    return fc.forecast_report(_progress(spark, tables_dir), AS_OF, TZ, 28, "started")


def report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reportable region's forecast as readable text."""
    return fc.report_text(publish_forecast_report(spark, tables_dir))


def daily_progress_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily doses, first and second doses per region from the cumulative counters."""
    return pg.daily_increments(_progress(spark, tables_dir), tz=TZ)


def product_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's current split of doses by product and dose number."""
    return pg.product_mix(_progress(spark, tables_dir))


def cohort_totals_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's current people per age group and dose."""
    return pg.cohort_totals_by_age(_progress(spark, tables_dir))


def cohort_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals minus their cohort and product breakdowns, per stored row."""
    return pg.cohort_gaps(_progress(spark, tables_dir))


def national_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The national region's first doses against the sum of all other regions, per day."""
    return pg.national_total_check(_progress(spark, tables_dir), tz=TZ)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-week-ahead predictions of the 28-day extrapolation against what happened."""
    return pg.forecast_backtest(_progress(spark, tables_dir), BACKTEST_FIRST_DAY, BACKTEST_LAST_DAY, tz=TZ)


def trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion forecast from a least-squares line over the last 28 days."""
    return pg.trend_forecast(_progress(spark, tables_dir), TREND_FIRST_DAY, TREND_LAST_DAY, AS_OF, tz=TZ)


def forecast_report_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the completion dates of a finished campaign's daily reports were off."""
    return pg.report_accuracy(read_table(spark, tables_dir, PROGRESS_HISTORY), tz=TZ)


def forecast_from_past_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each region would be done if it went on like regions of the finished campaign, next to the linear estimate."""
    return pg.past_campaign_forecast(publish_forecast_report(spark, tables_dir),
                                     read_table(spark, tables_dir, PROGRESS_HISTORY), AS_OF, TZ)


def saturating_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people each region's first doses will reach, and when, by a curve that levels off."""
    return saturation.saturating_forecast(_progress(spark, tables_dir), TZ)
