"""Ingest jobs over landed files: what a load would read, reject and append.

These jobs are read-only views of the load; ``counterflow.plans.loading``
performs the writes with the same plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterflow.functions import parse_local_time, wall_clock_micros
from counterflow.functions.columns import MICROS_PER_HOUR
from counterflow.operators import ingest
from counterflow.plans.loading import plan_district_load, plan_progress_load
from counterflow.schemas import PROGRESS_COLUMNS, SNAPSHOT_COLUMNS
from counterflow.sources import archives as arc
from counterflow.sources import timeline as tl
from counterflow.sources.tables import DISTRICT_ARCHIVES, DISTRICT_COUNTS, PROGRESS_ROWS, TIMELINE_FILES, read_table


# Records are sorted by key before they are shuffled. With the time first, neighbours mostly come from one archive; its path
# and batch id then repeat from row to row and compress well.
TIME_FIRST_KEY = ["observed_at", "area_id"]


def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DISTRICT_ARCHIVES)


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DISTRICT_COUNTS)


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arc.archive_listing(_archives(spark, tables_dir).select("path"))


def _unpacked_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``*.zip`` archive with a batch id, unpacked (regardless of what is stored)."""
    files = _archives(spark, tables_dir)
    targets = arc.loadable(arc.archive_listing(files.select("path"))).select("path", "batch_id")
    return arc.unpack_archives(arc.with_content(files, targets))


def _conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.conform_district_records(arc.member_records(_unpacked_all(spark, tables_dir)))


def archive_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed district files with batch id, backfill flag and selector membership."""
    return _listing(spark, tables_dir)


def distinct_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One archive per batch id: its first path and the number of copies."""
    return arc.distinct_archives(_listing(spark, tables_dir)).select("batch_id", "first_path", "copies", "is_backfill")


def unloaded_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives whose batch id has no stored row yet."""
    loaded = ingest.stored_batches(_stored(spark, tables_dir))
    return (arc.distinct_archives(_listing(spark, tables_dir)).join(loaded, "batch_id", "left_anti")
            .select("batch_id", "first_path", "is_backfill"))


def archive_content_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch ids whose landed copies differ in content."""
    return arc.content_drift(_archives(spark, tables_dir))


def district_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the district member of every readable archive, fields as text."""
    return arc.member_records(_unpacked_all(spark, tables_dir))


def archive_read_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that cannot be opened or lack the district member."""
    return arc.read_errors(_unpacked_all(spark, tables_dir))


def conform_district_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid district records, typed."""
    return ingest.valid_rows(_conformed(spark, tables_dir))


def quarantine_district_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invalid district records with the check they failed."""
    return ingest.rejected_rows(_conformed(spark, tables_dir))


def first_reading_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first valid landed record per district and time."""
    valid = ingest.valid_rows(_conformed(spark, tables_dir))
    return ingest.first_per_key(valid, TIME_FIRST_KEY, ["path", "record_no"])


def new_district_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed readings whose key the stored table lacks, whatever batches were loaded."""
    return ingest.new_rows(first_reading_per_key(spark, tables_dir), _stored(spark, tables_dir), TIME_FIRST_KEY,
                           range_column="observed_at")


def _district_plan(spark: SparkSession, tables_dir: str):
    return plan_district_load(_archives(spark, tables_dir), _stored(spark, tables_dir))


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one load does with every landed district file."""
    return _district_plan(spark, tables_dir).audit


def load_district_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings a load of all landed archives appends to the stored table."""
    return _district_plan(spark, tables_dir).appended.select(*SNAPSHOT_COLUMNS)


def archive_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours between each archive's latest stated reading time and its landing."""
    records = arc.member_records(_unpacked_all(spark, tables_dir))
    published = records.groupBy("path").agg(F.max(parse_local_time("observed_at_text")).alias("published_at"))
    landed = _archives(spark, tables_dir).select("path", "modified_at")
    listing = _listing(spark, tables_dir).select("path", "batch_id")
    # The stated time is read as UTC; landing times are instants.
    hours = (F.unix_micros("modified_at") - wall_clock_micros("published_at")) / MICROS_PER_HOUR
    return (published.join(landed, "path").join(listing, "path")
            .select("path", "batch_id", "modified_at", "published_at", hours.alias("lateness_hours")))


def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TIMELINE_FILES)


def _progress_plan(spark: SparkSession, tables_dir: str):
    return plan_progress_load(_deliveries(spark, tables_dir), read_table(spark, tables_dir, PROGRESS_ROWS))


def timeline_header_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each delivery's header fields map to stored columns."""
    return tl.header_map(_deliveries(spark, tables_dir))


def reject_progress_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered records that do not parse, and whether the load would skip them."""
    classified = _progress_plan(spark, tables_dir).classified
    return classified.where(~F.col("parse_ok")).select(
        "path", "record_no", "region_id_text", "reported_at_text",
        (F.col("outcome") == "known").alias("known_key"))


def timeline_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: records, new rows, known keys, unparsable rows and header flags."""
    return _progress_plan(spark, tables_dir).audit


def timeline_redelivery_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered records that revise a stored or earlier delivered row."""
    plan = _progress_plan(spark, tables_dir)
    return ingest.redelivery_revisions(plan.classified, read_table(spark, tables_dir, PROGRESS_ROWS))


def load_progress_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows a load of all deliveries appends, one per row and measure.

    Evaluating it fails if any record under a new key does not parse.
    """
    rows = ingest.guarded_new_rows(_progress_plan(spark, tables_dir).classified)
    return ingest.progress_long(rows.select(*PROGRESS_COLUMNS))
