"""Idempotent loads of landed files into the stored tables.

``plan_district_load`` and ``plan_progress_load`` build lazy plans; the
``load_*`` functions run them and write, in this order: the new rows, the
quarantined records, then the per-file audit. The audit is written last, so a
file counts as loaded only after its rows are stored. Every write is an append
of rows selected by an anti join against what is stored, so a rerun or a
restart after a failure appends nothing twice (one writer per table).

Before anything is written the outputs are kept on shared storage: the audit
then reflects the table as it was before this load, and archives are unpacked
once even though several outputs use them. With a ``Journal`` a run that was
stopped is continued with these very outputs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from counterflow.functions import merge_days, on_days, utc_day, within_days, within_local_days
from counterflow.journal import Checkpoints, Journal, ensure_checkpoint_dir, path_exists, read_or_empty
from counterflow.operators import ingest
from counterflow.operators.retention import needed_readings
from counterflow.schemas import (PROGRESS_COLUMNS, PROGRESS_KEY, PROGRESS_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_KEY,
                                 SNAPSHOT_SCHEMA)
from counterflow.sources import archives as arc
from counterflow.sources import timeline as tl


@dataclass
class DistrictLoadPlan:
    listing: DataFrame
    first_paths: DataFrame
    loaded: DataFrame
    unpacked: DataFrame
    conformed: DataFrame
    appended: DataFrame
    audit: DataFrame

    @property
    def quarantine(self) -> DataFrame:
        """Invalid records, and unreadable archives as record 0."""
        errors = arc.read_errors(self.unpacked).select(
            "path", F.lit(0).cast("bigint").alias("record_no"), "batch_id", F.col("error").alias("reason"))
        return ingest.rejected_rows(self.conformed).unionByName(errors)


def _unchanged(df: DataFrame) -> DataFrame:
    return df


def _days_of(readings: DataFrame, stored: DataFrame) -> Column:
    """A filter that cuts ``stored`` to the calendar days of ``readings``: one row per day at most is collected."""
    ranges = merge_days([r.day for r in readings.select(F.to_date("observed_at").alias("day")).distinct().collect()])
    if DAY_PARTITION in stored.columns:
        # A day-partitioned table is pruned to those days before any file is opened.
        return within_days("observed_at", ranges) & on_days(DAY_PARTITION, ranges)
    return within_days("observed_at", ranges)


def plan_district_load(files: DataFrame, stored: DataFrame, loaded: DataFrame | None = None,
                       materialize: Callable[[DataFrame], DataFrame] = _unchanged,
                       arrival_order: bool = False, literal_bounds: bool = False,
                       unpacked: DataFrame | None = None) -> DistrictLoadPlan:
    """What a load of ``files`` into ``stored`` appends, rejects and reports.

    Archives already loaded are skipped: those whose batch id is among ``loaded``
    (see ``loaded_batches``) or, if that is not given, is carried by a stored row. Of
    archives sharing an id only the first path is read. The first valid record
    per ``(area_id, observed_at)`` in path, then record order, is appended
    unless the key is stored. ``materialize`` is applied to the unpacked
    records, the appended rows and the audit (a checkpoint when writing).

    With ``arrival_order`` files count in order of ``modified_at``, then path,
    instead of path order: the order in which a stream sees them. With
    ``literal_bounds`` the calendar days of the candidates are computed first
    (one small aggregation) so that the stored side is cut to those days at the
    Parquet scan, however far apart a late historical copy puts them; and the
    archives to read are named to the scan, unless there are very many.
    ``unpacked`` holds the records of archives that were opened and typed already, with
    the ``status`` of reading them, later copies included; each archive then counts as if it was loaded after those
    that landed before it, so a copy is read if the earlier ones gave no row.
    """
    listing = arc.archive_listing(files.select("path"))
    if arrival_order:
        landed = arc.loadable(listing).join(files.select("path", "modified_at"), "path")
        first_paths = landed.groupBy("batch_id").agg(
            F.min(F.struct("modified_at", "path"))["path"].alias("first_path"),
            F.count(F.lit(1)).alias("copies"), F.first("is_backfill").alias("is_backfill"))
    else:
        first_paths = arc.distinct_archives(listing)
    if loaded is None:
        loaded = materialize(ingest.stored_batches(stored))
    opened = unpacked is not None
    if not opened:
        to_read = ingest.skip_loaded_batches(first_paths, loaded).select(F.col("first_path").alias("path"), "batch_id")
        chosen = arc.chosen_files(files, materialize(to_read)) if literal_bounds else arc.with_content(files, to_read)
        unpacked = materialize(arc.unpack_archives(chosen))
        # Typing all fields is the costly step, so it is done once for all that follows.
        conformed = materialize(ingest.conform_district_records(arc.member_records(unpacked)))
    else:
        conformed = unpacked.where("record_no > 0").drop("status")
    counted = conformed
    valid = ingest.valid_rows(conformed)
    order = ["path", "record_no"]
    ordered = valid
    if arrival_order:
        order = ["modified_at", *order]
        ordered = valid.join(files.select("path", "modified_at"), "path")
    stored_filter = _days_of(valid, stored) if literal_bounds else None
    if opened:
        fresh = materialize(ingest.new_rows(ordered, stored, SNAPSHOT_KEY, range_column="observed_at",
                                            stored_filter=stored_filter))
        to_read = ingest.read_in_turn(ingest.skip_loaded_batches(landed, loaded), fresh, SNAPSHOT_KEY, materialize)
        first_paths = to_read.select("batch_id", F.col("path").alias("first_path"))
        # An anti join with those passed over: for a semi join Spark would scan the records once more, for a Bloom filter.
        passed = materialize(listing.select("path").join(to_read.select("path"), "path", "left_anti"))
        unpacked, conformed, ordered = (rows.join(passed, "path", "left_anti").select(*rows.columns)
                                        for rows in (unpacked, conformed, fresh))
    first = ingest.first_per_key(ordered, SNAPSHOT_KEY, order).select(*valid.columns)
    appended = materialize(first if opened else ingest.new_rows(first, stored, SNAPSHOT_KEY, range_column="observed_at",
                                                                stored_filter=stored_filter))
    audit_rows = materialize(ingest.district_audit(listing, first_paths, loaded, unpacked, counted, appended))
    return DistrictLoadPlan(listing, first_paths, loaded, unpacked, conformed, appended, audit_rows)


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


DAY_PARTITION = "day"


def append_rows(rows: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
    """Insert-only sink: append ``rows`` to the Parquet table at ``table``; nothing is replaced."""
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table)


def is_day_partitioned(spark: SparkSession, table: str) -> bool:
    """Whether the table at ``table`` keeps its rows in ``day=...`` folders."""
    if not path_exists(spark, table):
        return False
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table)
    children = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(jvm_path)
    return any(child.getPath().getName().startswith(f"{DAY_PARTITION}=") for child in children)


AUDIT_SCHEMA = ("path string, batch_id string, status string, records bigint, inserted bigint, "
                "duplicates bigint, rejected bigint, empty boolean")


def completed_batches(spark: SparkSession, table: DataFrame, audit: str) -> DataFrame:
    """Batch ids whose archives were loaded to the end.

    Those are the ids audited as read, and the ids that the table held before its first audited load; these are
    written beside the audit, once, before that load appends anything.
    """
    earlier = f"{audit.rstrip('/')}_earlier_batches"
    if not read_or_empty(spark, earlier, "batch_id string").inputFiles():
        # One file even for an empty table, so that the file shows that this was done.
        ingest.stored_batches(table).coalesce(1).write.mode("overwrite").parquet(earlier)
    read = read_or_empty(spark, audit, AUDIT_SCHEMA).where(F.col("status") == arc.READ).select("batch_id")
    return read_or_empty(spark, earlier, "batch_id string").unionByName(read)


def loaded_batches(spark: SparkSession, stored: DataFrame, audit: str) -> DataFrame:
    """Batch ids that a stored row carries and whose archives were loaded to the end.

    An archive whose load was stopped half-way is not among them and is read again, as is one that left no row. There is
    one row per archive, but finding them reads the whole stored table, so that is done once.
    """
    held = _checkpoint(ingest.stored_batches(stored))
    return _checkpoint(held.join(completed_batches(spark, held, audit).select("batch_id"), "batch_id", "left_semi"))


def removed_readings(table: str) -> str:
    """Where the keys and batch ids of readings that thinning left out of ``table`` are kept."""
    return f"{table.rstrip('/')}_removed"


def known_readings(spark: SparkSession, table: str) -> DataFrame:
    """The readings of ``table`` and those that thinning left out of it, which count as stored for every load."""
    stored, removed = read_or_empty(spark, table, SNAPSHOT_SCHEMA), removed_readings(table)
    if not path_exists(spark, removed):
        return stored
    gone = spark.read.parquet(removed)
    if DAY_PARTITION in stored.columns:
        gone = gone.withColumn(DAY_PARTITION, F.to_date("observed_at"))
    return stored.unionByName(gone, allowMissingColumns=True)


def write_thinned(spark: SparkSession, table: str, thinned: str, partition_by_day: bool = False) -> None:
    """Write the readings of ``table`` that daily figures need to ``thinned``, a new table that later loads can go on with.

    What is left out is remembered beside it, so that no load appends it again. That is written first and ``table`` is
    only read: after a stop it is whole, and a new attempt takes another place. Loads of ``table`` have to wait.
    """
    ensure_checkpoint_dir(spark)
    stored = read_or_empty(spark, table, SNAPSHOT_SCHEMA)
    kept = _checkpoint(needed_readings(stored))
    keys = [*SNAPSHOT_KEY, "batch_id"]
    gone = known_readings(spark, table).select(*keys).join(kept.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_anti")
    gone.write.parquet(removed_readings(thinned))
    if partition_by_day:
        kept.withColumn(DAY_PARTITION, F.to_date("observed_at")).write.partitionBy(DAY_PARTITION).parquet(thinned)
    else:
        kept.write.parquet(thinned)


def append_absent(spark: SparkSession, rows: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Append the rows whose key the table at ``table`` lacks; returns them, as they were kept for the write."""
    known = read_or_empty(spark, table, rows.schema).select(*keys)
    absent = _checkpoint(rows.join(known, keys, "left_anti").select(*rows.columns))
    append_rows(absent, table)
    return absent


def changed_outcomes(spark: SparkSession, outcomes: DataFrame, audit: str) -> DataFrame:
    """The audit rows that tell something new: files not audited before, or with another status.

    That a file is skipped because it was read before is nothing new.
    """
    known = read_or_empty(spark, audit, AUDIT_SCHEMA).select(F.col("path").alias("_path"), F.col("status").alias("_status"))
    repeated = (F.col("status") == F.col("_status")) | ((F.col("status") == "skipped") & (F.col("_status") == arc.READ))
    return outcomes.join(known, (F.col("path") == F.col("_path")) & repeated, "left_anti")


@dataclass
class LoadResult:
    """New rows of one load (in stored layout), records it put in quarantine and files it audited.

    They are kept until the journal is cleared, and counted only if someone asks.
    """
    rows: DataFrame
    rejected: DataFrame | None = None
    outcomes: DataFrame | None = None

    @cached_property
    def appended(self) -> int:
        return self.rows.count()

    @cached_property
    def quarantined(self) -> int:
        return 0 if self.rejected is None else self.rejected.count()

    @cached_property
    def audited(self) -> int | None:
        return None if self.outcomes is None else self.outcomes.count()


def load_district_archives(spark: SparkSession, files: DataFrame, table: str, quarantine: str,
                           audit: str, arrival_order: bool = False, partition_by_day: bool | None = None,
                           journal: Journal | Checkpoints | None = None, unpacked: DataFrame | None = None,
                           loaded: DataFrame | None = None) -> LoadResult:
    """Append new readings of ``files`` to the snapshot table at ``table``.

    ``partition_by_day`` keeps the table in ``day=...`` folders (the calendar
    day of ``observed_at``), so that loads and incidence refreshes read only
    the days they touch; by default an existing table keeps its layout and a
    new one is written flat. Asking for the other layout of an existing table
    is an error, as one table cannot mix both. A file gets an audit row when its
    outcome changes. With a ``journal``, a load that was stopped is continued:
    the same rows count as new, whatever part of them is stored already.
    ``unpacked`` and ``loaded`` are passed on to ``plan_district_load``; ``files`` then needs no ``content``.
    """
    ensure_checkpoint_dir(spark)
    journal = journal or Checkpoints()
    partitioned = is_day_partitioned(spark, table)
    if partition_by_day is not None and path_exists(spark, table) and partition_by_day != partitioned:
        raise ValueError(f"{table} is {'' if partitioned else 'not '}partitioned by day")
    if partition_by_day and not path_exists(spark, table):
        partitioned = True
    stored = known_readings(spark, table)

    @cache
    def plan() -> DistrictLoadPlan:
        known = loaded_batches(spark, stored, audit) if loaded is None else loaded
        return plan_district_load(files, stored, known, materialize=_checkpoint, arrival_order=arrival_order,
                                  literal_bounds=True, unpacked=unpacked)

    rows = journal.once("readings", lambda: plan().appended.select(*SNAPSHOT_COLUMNS))
    rejected = journal.once("rejected", lambda: plan().quarantine)
    outcomes = journal.once("outcomes", lambda: plan().audit)
    missing = rows
    if journal.resumed:
        days = [r.day for r in rows.select(F.to_date("observed_at").alias("day")).distinct().collect()]
        missing = _checkpoint(ingest.new_rows(rows, stored, SNAPSHOT_KEY,
                                              stored_filter=within_days("observed_at", merge_days(days))))
    if partitioned:
        append_rows(missing.withColumn(DAY_PARTITION, F.to_date("observed_at")), table, [DAY_PARTITION])
    else:
        append_rows(missing, table)
    quarantined = append_absent(spark, rejected, quarantine, ["path", "record_no"])
    changed = _checkpoint(changed_outcomes(spark, outcomes, audit))
    append_rows(changed, audit)
    return LoadResult(rows, quarantined, changed)


@dataclass
class ProgressLoadPlan:
    tokens: DataFrame
    classified: DataFrame

    @property
    def new_rows(self) -> DataFrame:
        return self.classified.where(F.col("outcome") == "new")

    @property
    def audit(self) -> DataFrame:
        return ingest.progress_audit(self.tokens, self.classified)


def plan_progress_load(files: DataFrame, stored: DataFrame, materialize: Callable[[DataFrame], DataFrame] = _unchanged,
                       arrival_order: bool = False, literal_bounds: bool = False) -> ProgressLoadPlan:
    """Classify every delivered record as known, new or rejected against ``stored``.

    Records count in path order, or with ``arrival_order`` in order of ``modified_at``, then path; that time is then a
    column of the records. With ``literal_bounds`` the delivered days are computed first (one small aggregation), so
    that only the stored keys of those days are read.
    """
    tokens = materialize(tl.tokenize_deliveries(files))
    conformed = ingest.conform_progress_records(tl.delivery_records(tokens))
    order = ["path", "record_no"]
    if arrival_order:
        conformed = conformed.join(files.select("path", "modified_at"), "path")
        order = ["modified_at", *order]
    if literal_bounds:
        conformed = materialize(conformed)
        days = [r.day for r in conformed.select(utc_day(F.col("reported_at")).alias("day")).distinct().collect() if r.day]
        stored = stored.where(within_local_days("reported_at", merge_days(days)))
    return ProgressLoadPlan(tokens, materialize(ingest.classify_progress_records(conformed, stored, order)))


class UnparsableDeliveryError(ValueError):
    """A delivery holds a record that does not parse under a key not stored yet."""


def refuse_rejected(classified: DataFrame) -> None:
    """Raise an error that names the first records rejected, if there are any."""
    failures = classified.where("outcome = 'rejected'").select("path", "record_no").limit(5).collect()
    if failures:
        listed = ", ".join(f"{r.path} record {r.record_no}" for r in failures)
        raise UnparsableDeliveryError(f"unparsable records under new keys: {listed}")


def append_progress(spark: SparkSession, rows: DataFrame, table: str, resumed: bool) -> None:
    """Append new progress rows; in a load that is continued, only those still missing."""
    append_absent(spark, rows, table, PROGRESS_KEY) if resumed else append_rows(rows, table)


PROGRESS_AUDIT_SCHEMA = ("path string, records bigint, new_rows bigint, known bigint, rejected bigint, "
                         "header_only boolean, header_repaired boolean")


def append_progress_audit(spark: SparkSession, outcomes: DataFrame, audit: str) -> None:
    """Append the deliveries' audit rows; one that was audited before needs new rows to get another."""
    known = read_or_empty(spark, audit, PROGRESS_AUDIT_SCHEMA).select(
        F.col("path").alias("_path"), F.col("new_rows").alias("_new_rows"))
    repeated = (F.col("new_rows") == 0) | (F.col("new_rows") == F.col("_new_rows"))
    append_rows(_checkpoint(outcomes.join(known, (F.col("path") == F.col("_path")) & repeated, "left_anti")), audit)


def load_progress_timeline(spark: SparkSession, files: DataFrame, table: str, audit: str,
                           journal: Journal | Checkpoints | None = None) -> LoadResult:
    """Append the unseen rows of ``files`` to the progress table at ``table``.

    Nothing is written when any record under a new key fails to parse. With a
    ``journal``, a load that was stopped is continued with the same rows.
    """
    ensure_checkpoint_dir(spark)
    journal = journal or Checkpoints()

    @cache
    def plan() -> ProgressLoadPlan:
        stored = read_or_empty(spark, table, PROGRESS_SCHEMA)
        made = plan_progress_load(files, stored, materialize=_checkpoint, literal_bounds=True)
        refuse_rejected(made.classified)
        return made

    new = journal.once("progress", lambda: plan().new_rows.select(*PROGRESS_COLUMNS))
    outcomes = journal.once("deliveries", lambda: plan().audit)
    append_progress(spark, new, table, journal.resumed)
    append_progress_audit(spark, outcomes, audit)
    return LoadResult(new)
