"""Load progress deliveries as they land, publish each day's forecast once, and keep a page for every region.

A region's report for a day is published by the first delivery after which both compared days are stored, as of the
time at which that delivery landed, and never changes. The deliveries of a micro-batch are classified together and the
reports that each of them makes possible are worked out in one pass, before anything is written. All of it is kept in a
journal beside the stream's checkpoint: a stream that was stopped writes what is missing, and so gives what an
uninterrupted one gives, wherever it was stopped.

A delivery with a record that does not parse under a new key appends nothing and stops the stream, after the deliveries
before it were loaded and published.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from counterflow.functions import day_of, merge_days, within_local_days
from counterflow.journal import Journal, ensure_checkpoint_dir, read_or_empty
from counterflow.operators.forecast import first_reports, forecast_page, forecast_report, instant
from counterflow.plans.loading import (
    ProgressLoadPlan,
    append_progress,
    append_progress_audit,
    append_rows,
    plan_progress_load,
    refuse_rejected,
)
from counterflow.schemas import PROGRESS_COLUMNS, PROGRESS_KEY, PROGRESS_SCHEMA
from counterflow.streaming.landing import landed_file_stream

REPORT_COLUMNS = ["report_day", "region_id", "region_name", "population", "reached", "remaining", "start_value",
                  "gain", "gain_per_day", "days_left", "done_date", "done_text"]
REPORT_SCHEMA = ("report_day date, region_id bigint, region_name string, population bigint, reached bigint, "
                 "remaining bigint, start_value bigint, gain bigint, gain_per_day double, days_left bigint, "
                 "done_date date, done_text string")
PUBLISHED_SCHEMA = f"{REPORT_SCHEMA}, published_at timestamp"
PAGE_SCHEMA = ("region_id bigint, report_day date, published_at timestamp, done_text string, updated_text string, "
               "page string")


def write_report(report: DataFrame, path: str) -> None:
    """Replace the report table's rows of the report days present in ``report`` only."""
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_day").parquet(path))


def append_reports(spark: SparkSession, rows: DataFrame, reports: str) -> None:
    """Publish reports of regions and days that have none yet."""
    published = read_or_empty(spark, reports, PUBLISHED_SCHEMA).select("region_id", "report_day")
    fresh = rows.join(published, ["region_id", "report_day"], "left_anti")
    append_rows(fresh.select(*REPORT_COLUMNS, "published_at"), reports, ["report_day"])


def publish_fresh(spark: SparkSession, table: str, reports: str, as_of: datetime, tz: str = "UTC",
                  days: int = 28, measure: str = "started") -> None:
    """Publish the reports of regions that became publishable at ``as_of``, from the rows stored by now."""
    stored = read_or_empty(spark, table, PROGRESS_SCHEMA)
    report = forecast_report(stored, as_of, tz, days, measure).withColumn("published_at", instant(as_of))
    append_reports(spark, report, reports)


def replace_pages(spark: SparkSession, reports: str, pages: str, days: int = 28) -> None:
    """Write the page of every region whose newest published report is newer than its page, replacing that page only.

    Each region's page is a folder of its own, so no other page is touched. A page lost by a stop is written again.
    """
    published = read_or_empty(spark, reports, PUBLISHED_SCHEMA)
    newest = published.groupBy("region_id").agg(F.max_by(F.struct(*[c for c in published.columns if c != "region_id"]),
                                                        "report_day").alias("r")).select("region_id", "r.*")
    current = read_or_empty(spark, pages, PAGE_SCHEMA).select("region_id", F.col("report_day").alias("_shown"))
    stale = newest.join(current, "region_id", "left").where(
        F.col("_shown").isNull() | (F.col("report_day") > F.col("_shown")))
    # Kept before the write, which replaces part of the table that is read here.
    written = forecast_page(stale, days).checkpoint(eager=True)
    (written.repartition("region_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("region_id").parquet(pages))


def reports_due(progress: DataFrame, new: DataFrame, runs: DataFrame, tz: str, days: int, measure: str) -> DataFrame:
    """Reports that the deliveries ``runs`` make possible, from the stored rows and the ``new`` ones they bring.

    Only the stored rows of the compared days are read: at most two a delivery.
    """
    asked = [r.day for r in runs.select(day_of("as_of", tz).alias("day")).distinct().collect()]
    compared = merge_days([day - timedelta(days=back) for day in asked for back in (1, days + 1)])
    earlier = (progress.where(within_local_days("reported_at", compared, tz))
               .join(new.select(*PROGRESS_KEY), PROGRESS_KEY, "left_anti")
               .select(*PROGRESS_COLUMNS, F.lit(None).cast("struct<as_of: timestamp, path: string>").alias("arrived")))
    arrived = new.select(*PROGRESS_COLUMNS, F.struct(F.col("modified_at").alias("as_of"), "path").alias("arrived"))
    return first_reports(earlier.unionByName(arrived), runs, tz, days, measure)


def before_failure(plan: ProgressLoadPlan, files: DataFrame) -> ProgressLoadPlan:
    """The plan for the deliveries that landed before the first with a rejected record; an error if there are none."""
    arrival = F.struct(F.unix_micros("modified_at").alias("at"), F.col("path").alias("path"))
    failing = plan.classified.where("outcome = 'rejected'").agg(F.min(arrival).alias("first")).first()["first"]
    if not failing:
        return plan
    earlier = files.where(arrival < F.struct(F.lit(failing["at"]).alias("at"), F.lit(failing["path"]).alias("path")))
    if earlier.isEmpty():
        refuse_rejected(plan.classified)
    return ProgressLoadPlan(*(rows.join(earlier.select("path"), "path", "left_semi") for rows in (plan.tokens, plan.classified)))


def load_arrivals(spark: SparkSession, batch: DataFrame, table: str, audit: str, folder: str, reports: str | None = None,
                  pages: str | None = None, tz: str = "UTC", days: int = 28, measure: str = "started") -> None:
    """Load the deliveries of ``batch`` in order of arrival, with the reports and pages that they make possible.

    ``folder`` keeps what the batch writes and which of its deliveries are finished. All deliveries before the first
    with a rejected record are handled together; then that one raises an error.
    """
    while True:
        finished = read_or_empty(spark, f"{folder}/finished", "path string")
        done = finished.count()
        left = batch.join(finished, "path", "left_anti") if done else batch
        if left.isEmpty():
            return
        journal = Journal(spark, f"{folder}/{done}")
        stored = read_or_empty(spark, table, PROGRESS_SCHEMA)

        @cache
        def plan() -> ProgressLoadPlan:
            made = plan_progress_load(left, stored, materialize=lambda rows: rows.checkpoint(eager=True),
                                      arrival_order=True, literal_bounds=True)
            return before_failure(made, left)

        new = journal.once("progress", lambda: plan().new_rows.select(*PROGRESS_COLUMNS, "path", "modified_at"))
        outcomes = journal.once("deliveries", lambda: plan().audit.join(left.select("path", "modified_at"), "path"))
        runs = outcomes.select(F.col("modified_at").alias("as_of"), "path")
        due = journal.once("reports", lambda: reports_due(stored, new, runs, tz, days, measure)) if reports else None
        append_progress(spark, new.select(*PROGRESS_COLUMNS), table, journal.resumed)
        if reports:
            append_reports(spark, due, reports)
        if reports and pages:
            replace_pages(spark, reports, pages, days)
        append_progress_audit(spark, outcomes.drop("modified_at"), audit)
        outcomes.select("path").coalesce(1).write.mode("append").parquet(f"{folder}/finished")
        journal.clear()


def stream_progress_timeline(spark: SparkSession, landing: str | DataFrame, table: str, audit: str, checkpoint: str,
                             reports: str | None = None, tz: str = "UTC", days: int = 28,
                             measure: str = "started", available_now: bool = True,
                             processing_time: str | None = None, reader_options: dict[str, str] | None = None,
                             pages: str | None = None, max_files_per_trigger: int = 64) -> StreamingQuery:
    """Start the stream of deliveries; with ``reports``, publish fresh forecasts too, and with ``pages`` their pages.

    ``landing`` is the folder where they land, or a stream of landed files.
    """
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_arrivals(spark, batch, table, audit, f"{checkpoint}/loads/{batch_id}", reports, pages, tz, days, measure)

    files = (landed_file_stream(spark, landing, max_files_per_trigger, reader_options=reader_options)
             if isinstance(landing, str) else landing)
    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
