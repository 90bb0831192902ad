"""The regular update of a store as one job: load both feeds, refresh the incidence, publish the day's forecasts.

``update_store`` keeps the tables below one folder current that the single updates of ``counterflow.streaming`` keep too:
readings, progress rows, incidence and daily reports, with the quarantine and audit tables of both loads. What an update is going to write is kept in a journal before it
writes, so the next call continues an update that was stopped, with the same rows and the same ``as_of``, and then makes
its own.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterflow.functions import instant_micros, utc_day
from counterflow.journal import Journal, ensure_checkpoint_dir, read_or_empty
from counterflow.operators.forecast import forecast_report
from counterflow.plans.loading import load_district_archives, load_progress_timeline
from counterflow.schemas import PROGRESS_SCHEMA, SNAPSHOT_SCHEMA
from counterflow.streaming.districts import INCIDENCE_SCHEMA, initialise_incidence, refresh_incidence
from counterflow.streaming.progress import REPORT_SCHEMA, write_report

TABLES = {"snapshots": "district_counts", "progress": "progress_rows", "incidence": "incidence", "reports": "daily_reports"}


def rows_per_day(spark: SparkSession, store: str) -> DataFrame:
    """``(store, day, stored_rows)`` for the four tables; one column of each is read."""
    tables = [("snapshots", SNAPSHOT_SCHEMA, F.to_date("observed_at")), ("progress", PROGRESS_SCHEMA, utc_day("reported_at")),
              ("incidence", INCIDENCE_SCHEMA, F.col("day")), ("reports", REPORT_SCHEMA, F.col("report_day"))]
    counts = [read_or_empty(spark, f"{store}/{TABLES[name]}", schema).groupBy(day.alias("day")).agg(F.count("*").alias("stored_rows"))
              .select(F.lit(name).alias("store"), "day", "stored_rows") for name, schema, day in tables]
    return counts[0].union(counts[1]).union(counts[2]).union(counts[3])


def _update(spark: SparkSession, store: str, archives: DataFrame, deliveries: DataFrame, as_of: datetime,
            journal: Journal) -> DataFrame:
    before = journal.once("before", lambda: rows_per_day(spark, store))
    loaded = load_district_archives(spark, archives, f"{store}/district_counts", f"{store}/district_quarantine",
                                    f"{store}/district_audit", journal=journal)
    refresh_incidence(spark, loaded.rows, f"{store}/incidence")
    load_progress_timeline(spark, deliveries, f"{store}/progress_rows", f"{store}/progress_audit", journal=journal)
    write_report(forecast_report(read_or_empty(spark, f"{store}/progress_rows", PROGRESS_SCHEMA), as_of), f"{store}/daily_reports")
    known = before.withColumnRenamed("stored_rows", "known_rows")
    # Rows are added or replaced, never removed, so each day's gain is the number of new keys.
    gains = rows_per_day(spark, store).join(known, ["store", "day"], "left").select(
        "store", "day", "stored_rows", (F.col("stored_rows") - F.coalesce("known_rows", F.lit(0))).alias("added_rows"))
    return journal.once("gains", lambda: gains)


def update_store(spark: SparkSession, store: str, archives: DataFrame, deliveries: DataFrame, as_of: datetime) -> DataFrame:
    """Bring the store up to date with the landed files; ``(store, day, stored_rows, added_rows)`` tells what it gained.

    District readings are those that ``load_district_archives`` appends, progress rows those of
    ``load_progress_timeline``, whose error on an unparsable new record ends the update. Only the incidence of days that
    new readings affect and the reports of the day before ``as_of`` are written anew. A second update adds nothing.
    """
    ensure_checkpoint_dir(spark)
    store = store.rstrip("/")
    initialise_incidence(spark, f"{store}/district_counts", f"{store}/incidence")
    while True:
        finished = read_or_empty(spark, f"{store}/_updates/finished", "as_of bigint")
        journal = Journal(spark, f"{store}/_updates/{finished.count()}")
        begun = journal.once("begun", lambda: spark.createDataFrame([(instant_micros(as_of),)], "as_of bigint")).first().as_of
        started = datetime.fromtimestamp(begun / 1_000_000, timezone.utc)
        gains = _update(spark, store, archives, deliveries, started, journal)
        spark.createDataFrame([(begun,)], "as_of bigint").coalesce(1).write.mode("append").parquet(f"{store}/_updates/finished")
        if begun == instant_micros(as_of):
            return gains
