"""Which stored readings the daily figures still need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterflow.functions import day_of
from counterflow.operators.incidence import population_of_reading
from counterflow.schemas import SNAPSHOT_COLUMNS


def needed_readings(readings: DataFrame) -> DataFrame:
    """The readings that daily maxima, incidence, gaps and staleness depend on; all others can go.

    Of each district code, name and day these are the first and the last reading and, among those with a positive rate,
    the last one and the earliest with the greatest total, rate and implied population. Thinning again changes nothing.

    The choices are plain minima and maxima, combined before rows are shuffled: only candidates leave a task, however
    often a counter was read.
    """
    rest = [c for c in SNAPSHOT_COLUMNS if c not in ("area_id", "area_name", "observed_at")]
    row = F.struct("observed_at", *rest)
    age = F.timestamp_diff("MICROSECOND", F.col("observed_at"), F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"))
    counted = F.col("rate") > 0

    def top(value):
        return F.max(F.when(counted & value.isNotNull(), F.struct(value.alias("value"), age.alias("age"), row.alias("row"))))["row"]

    population = F.when(counted, population_of_reading())
    kept = readings.groupBy("area_id", "area_name", day_of("observed_at").alias("day")).agg(
        F.array(F.min(row), F.max(row), F.max(F.when(counted, row)), top(F.col("total")), top(F.col("rate")),
                top(population)).alias("rows"))
    one_each = kept.select("area_id", "area_name", F.explode(F.array_distinct(F.array_compact("rows"))).alias("row"))
    return one_each.select("area_id", "area_name", "row.*").select(*SNAPSHOT_COLUMNS)
