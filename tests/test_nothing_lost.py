"""Loads and streams lose no reading. Archives and deliveries here are made up for the tests."""

from __future__ import annotations

import io
import os
import re
import zipfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from counterflow.operators import ingest
from counterflow.plans.ingest import new_district_rows
from counterflow.plans.loading import load_district_archives
from counterflow.schemas import PROGRESS_SCHEMA, SNAPSHOT_SCHEMA
from counterflow.sources.archives import csv_records
from counterflow.streaming import districts
from counterflow.streaming.districts import stream_district_archives
from counterflow.streaming.progress import publish_fresh

HEADER = "Bezirk;Anzahl;Anzahl_Inzidenz;GKZ;Timestamp\n"
LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def archive(*rows: tuple[int, int]) -> bytes:
    """A ZIP with one reading, ``(district code, count)``, for each row."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as out:
        out.writestr("Bezirke.csv", HEADER + "".join(f"Ort;{n};1,5;{code};2022-03-01T08:00:00\n" for code, n in rows))
    return data.getvalue()


def encrypted() -> bytes:
    """An archive whose member is marked as encrypted."""
    data = bytearray(archive((1, 1)))
    data[6] |= 1
    data[data.index(b"PK\x01\x02") + 8] |= 1
    return bytes(data)


def landed(spark, *files):
    start = datetime(2022, 3, 1, tzinfo=timezone.utc)
    rows = [(f"landing/{name}", start + timedelta(hours=i), len(content), bytearray(content))
            for i, (name, content) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, size_bytes long, content binary")


def test_a_lone_carriage_return_and_a_long_field_stay_in_their_record():
    header, records = csv_records(b'a;b\r\nx\ry;"1\r\n2"\nz;"' + b"w" * 200_000 + b'"\n')
    assert header == ["a", "b"]
    assert [[len(f) for f in r] for r in records] == [[3, 4], [1, 200_000]]


def test_a_bad_archive_costs_only_its_own_rows(spark, scratch_dir):
    files = landed(spark, ("data_a.aa-1.zip", archive((1, 5))), ("data_b.bb-1.zip", encrypted()),
                   ("data_c.cc-1.zip", archive((2, 6))))
    places = [f"{scratch_dir}/{name}" for name in ("table", "quarantine", "audit")]
    assert load_district_archives(spark, files, *places).appended == 2
    assert load_district_archives(spark, files, *places).appended == 0
    assert [r.reason for r in spark.read.parquet(places[1]).collect()] == ["unreadable"]


def test_a_half_stored_archive_is_finished(spark, scratch_dir):
    """A load that stopped after one of two rows, before its audit, is completed by the next."""
    table, quarantine, audit = (f"{scratch_dir}/{name}" for name in ("table", "quarantine", "audit"))
    load_district_archives(spark, landed(spark, ("data_a.aa-1.zip", archive((1, 5)))), table, quarantine, audit)
    half = [("Ort", 7, 1.5, 3, datetime(2022, 3, 1, 8), "bb-1")]
    spark.createDataFrame(half, SNAPSHOT_SCHEMA).write.mode("append").parquet(table)
    files = landed(spark, ("data_b.bb-1.zip", archive((3, 7), (4, 8))))
    assert load_district_archives(spark, files, table, quarantine, audit).appended == 1
    assert load_district_archives(spark, files, table, quarantine, audit).appended == 0


@pytest.mark.parametrize("files_per_batch", [1, 64])
def test_streams_read_later_copies_and_files_of_any_age(spark, scratch_dir, files_per_batch):
    """The first copy of one archive is unreadable, that of another holds only known rows; one file dates from 1970."""
    folder = f"{scratch_dir}/landing"
    os.makedirs(folder)
    contents = [("data_1.aa-1.zip", archive((1, 5))), ("data_2.bb-1.zip", b"no archive"),
                ("data_3.cc-1.zip", archive((1, 9))), ("data_4.bb-1.zip", archive((2, 6))),
                ("data_5.cc-1.zip", archive((1, 9), (3, 7)))]
    for i, (name, content) in enumerate(contents):
        with open(f"{folder}/{name}", "wb") as out:
            out.write(content)
        os.utime(f"{folder}/{name}", (1_650_000_000 + i, 1_650_000_000 + i))
    places = [f"{scratch_dir}/{name}" for name in ("table", "quarantine", "audit", "checkpoint")]

    def run():
        stream_district_archives(spark, folder, *places, max_files_per_trigger=files_per_batch,
                                 reader_options=LOCAL_FILES).awaitTermination()
        return sorted((r.area_id, r.total) for r in spark.read.parquet(places[0]).collect())

    assert run() == [(1, 5), (2, 6), (3, 7)]
    with open(f"{folder}/data (1).zip", "wb") as out:
        out.write(archive((4, 8)))
    os.utime(f"{folder}/data (1).zip", (86_400, 86_400))
    assert run() == [(1, 5), (2, 6), (3, 7), (4, 8)]


def test_publishing_starts_when_there_is_enough_history(spark, small_dir, scratch_dir):
    table, reports = f"{scratch_dir}/rows", f"{scratch_dir}/reports"
    rows = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{small_dir}/progress_rows.parquet")
    as_of = datetime(2022, 3, 1, 12, tzinfo=timezone.utc)
    rows.where("reported_at >= '2022-02-20' and reported_at < '2022-03-01'").write.parquet(table)
    publish_fresh(spark, table, reports, as_of)
    publish_fresh(spark, table, reports, as_of)
    rows.where("reported_at < '2022-02-20'").write.mode("append").parquet(table)
    publish_fresh(spark, table, reports, as_of)
    published = spark.read.parquet(reports)
    assert published.count() == published.select("region_id", "report_day").distinct().count() > 0
    publish_fresh(spark, table, reports, as_of)
    assert spark.read.parquet(reports).count() == published.count()


def test_counting_a_bad_delivery_fails(spark):
    bad = [("f", 1, None, 9, "rejected")]
    classified = spark.createDataFrame(bad, "path string, record_no long, reported_at timestamp, region_id long, outcome string")
    for name in PROGRESS_SCHEMA.fieldNames():
        if name not in classified.columns:
            classified = classified.withColumn(name, F.lit(None).cast(PROGRESS_SCHEMA[name].dataType))
    with pytest.raises(Exception, match="unparsable progress record"):
        ingest.guarded_new_rows(classified).count()


def test_archives_that_land_twice_are_loaded_together(spark, scratch_dir, monkeypatch):
    """One micro-batch is one load, and each copy counts only if the earlier ones gave no row."""
    folder = f"{scratch_dir}/landing"
    os.makedirs(folder)
    # Made up: the copy of aa-1 has another row, which stays out; bb-1 gives none at first, as aa-1 took its key, so its
    # copy is read and takes the key of cc-1, whose own copy is read then.
    contents = [("aa-1", (1, 5)), ("aa-1", (9, 9)), ("bb-1", (1, 6)), ("bb-1", (2, 6)), ("cc-1", (2, 7)), ("cc-1", (3, 7))]
    for i, (tag, row) in enumerate(contents):
        with open(f"{folder}/data_{i}.{tag}.zip", "wb") as out:
            out.write(archive(row))
        os.utime(f"{folder}/data_{i}.{tag}.zip", (1_650_000_000 + i, 1_650_000_000 + i))
    loads = []
    monkeypatch.setattr(districts, "load_district_archives",
                        lambda *args, **kwargs: loads.append(1) or load_district_archives(*args, **kwargs))
    places = [f"{scratch_dir}/{name}" for name in ("table", "quarantine", "audit", "checkpoint")]
    stream_district_archives(spark, folder, *places, reader_options=LOCAL_FILES).awaitTermination()
    assert sorted((r.area_id, r.total) for r in spark.read.parquet(places[0]).collect()) == [(1, 5), (2, 6), (3, 7)]
    audited = sorted((r.path.rsplit("_", 1)[1][0], r.status) for r in spark.read.parquet(places[2]).collect())
    assert audited == [("0", "read"), ("1", "skipped"), *((i, "read") for i in "2345")]
    assert len(loads) == 1


def test_new_readings_are_shuffled_in_order_of_time(spark, scratch_dir):
    """A stored reading without a whole key hides no new one; of repeated readings the first archive's counts."""
    at = datetime(2022, 3, 1, 8)
    stored = [("Ort", 5, 1.5, 1, at, "x"), ("Ort", 5, 1.5, 1, at, "x"), ("Ort", 6, 1.5, None, at, "x"), ("Ort", 7, 1.5, 2, None, "x")]
    spark.createDataFrame(stored, SNAPSHOT_SCHEMA).write.parquet(f"{scratch_dir}/district_counts.parquet")
    landed(spark, ("data_b.bb-1.zip", archive((2, 9), (3, 4))), ("data_a.aa-1.zip", archive((1, 8), (2, 6), (2, 7)))).write.parquet(
        f"{scratch_dir}/district_archives.parquet")
    new = new_district_rows(spark, scratch_dir)
    assert sorted((r.area_id, r.total, r.batch_id) for r in new.collect()) == [(2, 6, "aa-1"), (3, 4, "bb-1")]
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortAggregate\(key=\[observed_at#\d+, area_id", plan) and not re.search(r"hashpartitioning\(area_id", plan)
