"""Order-dependent operators over long per-key sequences.

A window partitioned by a key alone sends all of that key's rows to one task;
when one key (a live counter, a very active user) holds a large share of the
data, that task becomes the job. These operators partition by key *and* a time
segment, and carry what crosses segment borders through a one-row-per-segment
summary, which stays small whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


BUCKET_MICROS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def time_bucket(order: str, unit: str):
    """A whole number per ``unit`` of time, the same in every session time zone."""
    return F.floor(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                    F.col(order)) / BUCKET_MICROS[unit])


def running_total(rows: DataFrame, key: str, order: str, value: str, alias: str = "running",
                  segment: str = "day") -> DataFrame:
    """Add the cumulative sum of ``value`` per ``key`` up to and including each ``order`` value.

    Rows with equal ``order`` share one total (a range frame). One window pass
    over ``(key, segment)`` yields the running sum inside each segment and the
    segment's total; the totals (one row per segment) are accumulated per key
    and joined back on the same partitioning.
    """
    seg = rows.withColumn("_segment", time_bucket(order, segment))
    ordered = Window.partitionBy(key, "_segment").orderBy(order)
    whole = Window.partitionBy(key, "_segment")
    within = seg.select(
        "*",
        F.sum(value).over(ordered.rangeBetween(Window.unboundedPreceding, 0)).alias("_within"),
        F.sum(value).over(whole).alias("_segment_total"),
        F.lead(order).over(ordered).isNull().alias("_is_last"),
    )
    earlier = Window.partitionBy(key).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = within.where(F.col("_is_last")).select(
        key, "_segment", F.coalesce(F.sum("_segment_total").over(earlier), F.lit(0)).alias("_offset"))
    return (within.join(offsets, [key, "_segment"])
            .withColumn(alias, F.col("_within") + F.col("_offset"))
            .drop("_segment", "_within", "_segment_total", "_is_last", "_offset"))
