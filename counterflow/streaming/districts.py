"""Load district archives as they land and keep the rolling incidence current.

Each micro-batch runs the batch load against the stored table as it stands,
with files ordered by arrival, and copies of an archive counting only if the
earlier ones gave no row. Its archives are opened once; their records are
kept in a journal beside the stream's checkpoint until the micro-batch is
finished, so one that was stopped goes on with the same records, and every write
leaves out what is stored already.

Incidence is derived from daily maxima, not from the readings themselves. Each
load adds the maxima of its own readings to the table of daily maxima; reading it
merges them. A maximum counted twice stays the same, so a repeated write does no
harm, and a district that reports every few seconds costs one row a load and day.

The incidence table is partitioned by ``day``. New readings on day ``d`` change
the daily values of ``d``, the deltas of ``d`` and ``d + 1`` and therefore the
incidence of days ``d .. d + 8``; only those partitions are recomputed, from the
daily maxima of ``d - 8 .. d + 8``, and overwritten in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from counterflow.functions import merge_days, on_days
from counterflow.journal import Journal, ensure_checkpoint_dir, path_exists, read_or_empty
from counterflow.operators import incidence as inc
from counterflow.operators import ingest
from counterflow.plans.loading import known_readings, load_district_archives, loaded_batches
from counterflow.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from counterflow.sources import archives as arc
from counterflow.streaming.landing import landed_file_stream

INCIDENCE_SCHEMA = ("area_name string, area_id bigint, population bigint, total_diff bigint, "
                    "incidence double, day date")
# Days whose incidence a reading on day d can change: d .. d + INCIDENCE_REACH.
ROLLING_DAYS = 7
INCIDENCE_REACH = ROLLING_DAYS + 1


def daily_maxima_of(readings: DataFrame) -> DataFrame:
    return inc.daily_peak(inc.implied_population(readings))


def rolling_incidence_of(readings: DataFrame) -> DataFrame:
    return inc.rolling_incidence(daily_maxima_of(readings), ROLLING_DAYS)


DAILY_SCHEMA = "total bigint, rate double, population bigint, area_name string, area_id bigint, day date"


def daily_maxima_table(incidence_table: str) -> str:
    """Where the daily maxima behind an incidence table are kept."""
    return f"{incidence_table.rstrip('/')}_daily"


def add_daily_maxima(maxima: DataFrame, daily_table: str) -> None:
    """Add the daily maxima of some readings to those kept."""
    maxima.repartition("day").write.mode("append").partitionBy("day").parquet(daily_table)


def daily_maxima(spark: SparkSession, daily_table: str) -> DataFrame:
    """One row per name, code and day, as ``daily_peak`` over all readings gives them."""
    kept = read_or_empty(spark, daily_table, DAILY_SCHEMA)
    return kept.groupBy("area_name", "area_id", "day").agg(
        *[F.max(c).alias(c) for c in ("total", "rate", "population")]).select(*inc.DAILY_COLUMNS)


def write_incidence(incidence: DataFrame, path: str) -> None:
    """Overwrite only the ``day`` partitions present in ``incidence``."""
    (incidence.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def initialise_incidence(spark: SparkSession, table: str, incidence_table: str) -> None:
    """Compute the daily maxima and the full incidence once, from the readings stored before the first load.

    A note beside the tables tells a finished initialisation from one that was stopped, which is simply repeated.
    """
    note = f"{daily_maxima_table(incidence_table)}_complete"
    if path_exists(spark, note) and spark.read.schema("complete boolean").parquet(note).inputFiles():
        return
    stored = read_or_empty(spark, table, SNAPSHOT_SCHEMA).select(*SNAPSHOT_COLUMNS)
    add_daily_maxima(daily_maxima_of(stored), daily_maxima_table(incidence_table))
    write_incidence(inc.rolling_incidence(daily_maxima(spark, daily_maxima_table(incidence_table)), ROLLING_DAYS),
                    incidence_table)
    spark.range(1).select(F.lit(True).alias("complete")).coalesce(1).write.mode("append").parquet(note)


def refresh_incidence(spark: SparkSession, new: DataFrame, incidence_table: str) -> int:
    """Bring the incidence up to date with ``new`` readings; returns the number of days recomputed.

    Only the daily maxima of ``d - 8 .. d + 8`` around each day ``d`` of new readings are read, and only the ``day``
    partitions ``d .. d + 8`` are rewritten. The readings themselves are read once; those without a positive rate change
    no incidence.
    """
    maxima = daily_maxima_of(new).checkpoint()
    days = [r.day for r in maxima.select("day").distinct().collect()]
    if not days:
        return 0
    add_daily_maxima(maxima, daily_maxima_table(incidence_table))
    affected = merge_days(days, 0, INCIDENCE_REACH)
    daily = daily_maxima(spark, daily_maxima_table(incidence_table)).where(
        on_days("day", merge_days(days, INCIDENCE_REACH, INCIDENCE_REACH)))
    write_incidence(inc.rolling_incidence(daily, ROLLING_DAYS).where(on_days("day", affected)), incidence_table)
    return sum((last - first).days + 1 for first, last in affected)


def unpack_once(batch: DataFrame, files: DataFrame, loaded: DataFrame, journal: Journal) -> DataFrame:
    """The typed records of the micro-batch's archives that were not loaded before, from opening each archive once.

    ``files`` names the archives of ``batch``, and ``loaded`` the batch ids loaded before.
    """
    def records() -> DataFrame:
        landed = arc.loadable(arc.archive_listing(files.select("path")))
        unpacked = arc.unpack_archives(arc.with_content(batch, landed.join(loaded, "batch_id", "left_anti")))
        return ingest.conform_district_records(unpacked, "status")

    return journal.once("records", records)


def stream_district_archives(spark: SparkSession, landing: str | DataFrame, table: str, quarantine: str, audit: str,
                             checkpoint: str, incidence_table: str | None = None,
                             max_files_per_trigger: int = 64, available_now: bool = True,
                             processing_time: str | None = None,
                             reader_options: dict[str, str] | None = None,
                             partition_by_day: bool | None = None) -> StreamingQuery:
    """Start the stream; each micro-batch loads its archives in arrival order.

    ``landing`` is the folder where they land, or a stream of landed files.
    With ``incidence_table`` the seven-day incidence is kept current as well.
    ``available_now`` processes what has landed and stops; otherwise the stream
    runs with ``processing_time`` (for example ``"1 hour"``).
    """
    ensure_checkpoint_dir(spark)
    if incidence_table:
        initialise_incidence(spark, table, incidence_table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        journal = Journal(spark, f"{checkpoint}/loads/{batch_id}")
        # Whatever is read of a micro-batch, Spark reads the content of its files too, so their names are kept.
        files = batch.select("path", "modified_at").checkpoint()
        known = loaded_batches(spark, known_readings(spark, table), audit)
        load = load_district_archives(spark, files, table, quarantine, audit, arrival_order=True,
                                      partition_by_day=partition_by_day, journal=journal,
                                      unpacked=unpack_once(batch, files, known, journal), loaded=known)
        if incidence_table:
            refresh_incidence(spark, load.rows, incidence_table)
        journal.clear()

    files = (landed_file_stream(spark, landing, max_files_per_trigger, reader_options=reader_options)
             if isinstance(landing, str) else landing)
    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
