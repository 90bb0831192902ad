"""Streams over a landing folder of made-up files: arrival order, late copies, restarts, reports."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from counterflow.operators.incidence import INCIDENCE_COLUMNS
from counterflow.plans.loading import plan_district_load
from counterflow.schemas import LANDED_FILE_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from counterflow.sources.tables import read_landed_files
from counterflow.streaming.districts import (initialise_incidence, refresh_incidence, rolling_incidence_of,
                                             stream_district_archives)
from counterflow.streaming.landing import landed_table_stream
from tests.oracle import assert_same_rows

# The plain local file system reads names with colons; Spark's default wrapper does not.
LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
HEADER = "Bezirk;Anzahl;Anzahl_Inzidenz;GKZ;Timestamp\n"


def _archive(rows: list[tuple]) -> bytes:
    text = HEADER + "".join(f"{name};{total};{str(rate).replace('.', ',')};{area};{ts}\n"
                            for name, total, rate, area, ts in rows)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("Bezirke.csv", text)
    return buffer.getvalue()


def _land(folder: str, name: str, content: bytes, landed: datetime) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as out:
        out.write(content)
    stamp = landed.replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def _day(area: int, name: str, day: int, total: int) -> tuple:
    return (name, total, total / 10.0, area, f"2021-03-{day:02d}T08:00:00")


# Made-up feed: daily archives for two districts, then a numbered historical copy landing late that
# revises a stored day (ignored) and fills a missing one (appended).
FEED = [
    (f"data_2021-03-{d:02d}T09:00:00.t{d}.zip", [_day(1, "Nord", d, 10 * d), _day(2, "Süd", d, 5 * d)],
     datetime(2021, 3, d, 9)) for d in (1, 2, 3, 5, 6)
] + [("data (7).zip", [_day(1, "Nord", 3, 999), _day(1, "Nord", 4, 35)], datetime(2021, 3, 7, 9))]


def _expected(spark, landing):
    files = read_landed_files(spark, landing, reader_options=LOCAL_FILES)
    empty = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return plan_district_load(files, empty, arrival_order=True).appended.select(*SNAPSHOT_COLUMNS)


@pytest.mark.parametrize("by_day", [None, True], ids=["flat", "day-partitioned"])
def test_stream_equals_batch_and_survives_a_restart(spark, scratch_dir, by_day):
    landing = os.path.join(scratch_dir, "landing")
    args = (landing, f"{scratch_dir}/table", f"{scratch_dir}/q", f"{scratch_dir}/a", f"{scratch_dir}/ckpt")
    for name, rows, landed in FEED[:3]:
        _land(landing, name, _archive(rows), landed)
    stream_district_archives(spark, *args, incidence_table=f"{scratch_dir}/incidence", max_files_per_trigger=2,
                             reader_options=LOCAL_FILES, partition_by_day=by_day).awaitTermination()
    for name, rows, landed in FEED[3:]:
        _land(landing, name, _archive(rows), landed)
    stream_district_archives(spark, *args, incidence_table=f"{scratch_dir}/incidence", max_files_per_trigger=2,
                             reader_options=LOCAL_FILES, partition_by_day=by_day).awaitTermination()
    assert os.path.exists(f"{scratch_dir}/table/day=2021-03-04") == bool(by_day)
    stored = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{scratch_dir}/table").select(*SNAPSHOT_COLUMNS)
    assert_same_rows(stored.toPandas(), _expected(spark, landing).toPandas())
    # The late copy filled 03-04 for district 1 and did not revise 03-03.
    nord = {r.observed_at.day: r.total for r in stored.where(F.col("area_id") == 1).collect()}
    assert nord == {1: 10, 2: 20, 3: 30, 4: 35, 5: 50, 6: 60}
    incidence = spark.read.parquet(f"{scratch_dir}/incidence").select(
        "area_name", "area_id", "population", "total_diff", "incidence", "day")
    assert_same_rows(incidence.toPandas(), rolling_incidence_of(stored).toPandas())


def _delivery(rows: list[tuple]) -> bytes:
    text = "Datum;BundeslandID;Bevölkerung;Name;Teilgeimpfte\n" + "".join(
        f"{ts};{region};{population};Region {region};{started}\n" for ts, region, population, started in rows)
    return ("\ufeff" + text).encode()


def test_delivery_stream_publishes_each_report_day_once(spark, scratch_dir):
    from datetime import date, timedelta

    from counterflow.streaming.progress import stream_progress_timeline

    landing = os.path.join(scratch_dir, "deliveries")
    # Made-up deliveries for a made-up region: March history, a revised redelivery, a header-only file, April 1st.
    march = [(f"{date(2021, 3, d).isoformat()}T23:59:59+00:00", 1, 1000, 10 * d) for d in range(1, 32)]
    _land(landing, "timeline_0401.csv", _delivery(march), datetime(2021, 4, 1, 10))
    _land(landing, "timeline_0401b.csv", _delivery([(march[-1][0], 1, 1000, 999)]), datetime(2021, 4, 1, 20))
    _land(landing, "timeline_0402_empty.csv", _delivery([]), datetime(2021, 4, 2, 8))
    _land(landing, "timeline_0402.csv", _delivery([("2021-04-01T23:59:59+00:00", 1, 1000, 320)]), datetime(2021, 4, 2, 9))
    stream_progress_timeline(spark, landing, f"{scratch_dir}/progress", f"{scratch_dir}/audit",
                             f"{scratch_dir}/ckpt", reports=f"{scratch_dir}/reports",
                             reader_options=LOCAL_FILES).awaitTermination()
    stored = spark.read.parquet(f"{scratch_dir}/progress")
    assert stored.count() == 32
    assert stored.where("started = 999").count() == 0
    reports = {r.report_day: r for r in spark.read.parquet(f"{scratch_dir}/reports").collect()}
    assert set(reports) == {date(2021, 3, 31), date(2021, 4, 1)}
    first = reports[date(2021, 3, 31)]
    assert (first.reached, first.start_value, first.gain) == (310, 30, 280)
    assert first.done_date == date(2021, 4, 1) + timedelta(days=(1000 - 310) * 28 // 280)
    audit = {r.path.rsplit("/", 1)[1]: r for r in spark.read.parquet(f"{scratch_dir}/audit").collect()}
    assert audit["timeline_0402_empty.csv"].header_only
    assert (audit["timeline_0401b.csv"].known, audit["timeline_0401b.csv"].new_rows) == (1, 0)


def test_old_copy_landing_after_a_restart_is_loaded(spark, scratch_dir):
    """A file whose time lies months before the newest one is still picked up on a later run."""
    landing = os.path.join(scratch_dir, "landing")
    args = (landing, f"{scratch_dir}/table", f"{scratch_dir}/q", f"{scratch_dir}/a", f"{scratch_dir}/ckpt")
    # Made-up archives: a recent one, then a historical copy that keeps its old modification time.
    _land(landing, "data_2021-06-01T09:00:00.new.zip", _archive([_day(1, "Nord", 1, 10)]), datetime(2021, 6, 1, 9))
    stream_district_archives(spark, *args, reader_options=LOCAL_FILES).awaitTermination()
    _land(landing, "data (9).zip", _archive([_day(2, "Süd", 2, 20)]), datetime(2021, 3, 2, 9))
    stream_district_archives(spark, *args, reader_options=LOCAL_FILES).awaitTermination()
    stored = spark.read.parquet(f"{scratch_dir}/table")
    assert sorted(r.area_id for r in stored.collect()) == [1, 2]


def test_table_of_part_files_is_streamed_whole(spark, scratch_dir):
    """A table is one file or a folder of part files; neighbours with other names stay out."""
    rows = [(f"data_{i}.zip", datetime(2021, 3, 1 + i), 1, b"x") for i in range(10)]  # made up
    files = spark.createDataFrame(rows, LANDED_FILE_SCHEMA)
    files.repartition(4).write.parquet(f"{scratch_dir}/tables/parts.parquet")
    files.limit(3).toPandas().to_parquet(f"{scratch_dir}/tables/single.parquet", coerce_timestamps="us")
    for name, count in (("parts", 10), ("single", 3)):
        stream = landed_table_stream(spark, f"{scratch_dir}/tables", f"{name}.parquet").writeStream.trigger(availableNow=True)
        stream.option("checkpointLocation", f"{scratch_dir}/{name}_ckpt").start(f"{scratch_dir}/{name}").awaitTermination()
        assert spark.read.parquet(f"{scratch_dir}/{name}").select("path").distinct().count() == count


def test_landed_files_are_read_once_for_names_and_once_for_content(spark, scratch_dir):
    rows = [(f"in/{name}", landed, len(data := _archive(readings)), data) for name, readings, landed in FEED]
    spark.createDataFrame(rows, LANDED_FILE_SCHEMA).write.parquet(f"{scratch_dir}/landed")
    reads = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(path):
        reads.add(1)
        return True

    landing = landed_table_stream(spark, f"{scratch_dir}/landed").where(counted("path"))
    stream_district_archives(spark, landing, f"{scratch_dir}/table", f"{scratch_dir}/q", f"{scratch_dir}/a",
                             f"{scratch_dir}/ckpt").awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/table").count() == 11
    assert reads.value == 2 * len(FEED)


def test_incidence_refresh_reads_new_readings_once(spark, scratch_dir):
    """Made-up readings of nine days, one of them without a rate; those stored first end on the seventh day."""
    readings = spark.createDataFrame(
        [("Nord", 10 * d, 0.0 if d == 8 else float(d), 1, datetime(2021, 3, d, hour), "x") for d in range(1, 10) for hour in (8, 9)],
        SNAPSHOT_SCHEMA)
    early = F.col("observed_at") < "2021-03-08"
    readings.where(early).write.parquet(f"{scratch_dir}/table")
    initialise_incidence(spark, f"{scratch_dir}/table", f"{scratch_dir}/incidence")
    reads = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(total):
        reads.add(1)
        return True

    new = readings.where(~early).checkpoint().where(counted("total"))
    assert refresh_incidence(spark, new, f"{scratch_dir}/incidence") == 9
    assert reads.value <= 4
    incidence = spark.read.parquet(f"{scratch_dir}/incidence").select(*INCIDENCE_COLUMNS)
    assert_same_rows(incidence.toPandas(), rolling_incidence_of(readings).toPandas())
