"""Make the derived relations over the stored tables queryable by name.

Nine relations derive from the district snapshots and nine from the progress
timeline; all are lazy temp views, so ``spark.sql`` over them is planned and
optimised like the DataFrame jobs (filters and column pruning reach the scans).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterflow.operators import forecast as fc
from counterflow.operators import incidence as inc
from counterflow.plans import forecast as forecast_jobs
from counterflow.plans import incidence as incidence_jobs
from counterflow.sources.tables import DISTRICT_COUNTS, PROGRESS_ROWS, read_table

TRAILING_PERIODS = (1, 5, 7, 14)
FORECAST_PERIODS = (7, 28)


def derived_relations(readings: DataFrame, progress: DataFrame, as_of: datetime, tz: str = "UTC",
                      report_day: date | None = None) -> dict[str, DataFrame]:
    """The eighteen derived relations, by name, for one run at ``as_of`` in ``tz``."""
    today = report_day or fc.local_date(as_of, tz)
    with_population = inc.implied_population(readings)
    daily = inc.daily_peak(with_population)
    deltas = inc.daily_delta(daily)
    relations = {
        "implied_population": with_population.drop("day"),
        "district_day": with_population,
        "daily_peak": daily,
        "daily_delta": deltas,
        "rolling_incidence": inc.rolling_incidence(daily, 7),
    }
    for days in TRAILING_PERIODS:
        relations[f"trailing_totals_{days}"] = inc.trailing_totals(deltas, days, today)
    relations["progress_now"] = fc.snapshot_at(progress, 0, as_of, tz)
    for days in FORECAST_PERIODS:
        relations[f"progress_{days}_days_ago"] = fc.snapshot_at(progress, days, as_of, tz)
        diff = fc.period_diff(progress, days, as_of, tz)
        relations[f"period_diff_{days}"] = diff
        estimates = fc.days_to_percent(fc.days_to_target(diff, days), days)
        relations[f"estimates_{days}"] = estimates
        relations[f"completion_dates_{days}"] = fc.completion_dates(estimates, as_of)
    return relations


def register_derived_views(readings: DataFrame, progress: DataFrame, as_of: datetime,
                           tz: str = "UTC", report_day: date | None = None) -> list[str]:
    """Register every derived relation as a temp view of the inputs' session; returns the view names."""
    relations = derived_relations(readings, progress, as_of, tz, report_day)
    for name, relation in relations.items():
        relation.createOrReplaceTempView(name)
    return list(relations)


def register_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the views for the daily run and report each one's row count."""
    names = register_derived_views(
        read_table(spark, tables_dir, DISTRICT_COUNTS), read_table(spark, tables_dir, PROGRESS_ROWS),
        forecast_jobs.AS_OF, forecast_jobs.TZ, incidence_jobs.REPORT_DAY)
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view"), "rows")
              for name in names]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
