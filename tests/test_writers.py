"""Report table writes and archive scans over a real landing folder."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from counterflow.operators.forecast import forecast_report
from counterflow.sources.archives import scan_archives
from counterflow.streaming.progress import write_report

# The plain local file system reads names with colons; Spark's default wrapper does not.
LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def test_report_rewrites_only_its_day(spark, small_dir, scratch_dir):
    progress = spark.read.parquet(f"{small_dir}/progress_rows.parquet")
    target = f"{scratch_dir}/reports"
    first = forecast_report(progress, datetime(2022, 6, 1, 12, tzinfo=timezone.utc))
    second = forecast_report(progress, datetime(2022, 5, 31, 12, tzinfo=timezone.utc))
    write_report(first, target)
    write_report(second, target)
    days = {r.report_day: r["count"] for r in spark.read.parquet(target).groupBy("report_day").count().collect()}
    assert days == {date(2022, 5, 31): first.count(), date(2022, 5, 30): second.count()}
    # Publishing a day again replaces that day only, with the new rows.
    write_report(first.withColumn("region_name", F.lit("renamed")), target)
    after = spark.read.parquet(target)
    assert after.where("report_day = '2022-05-31'").select("region_name").distinct().collect()[0][0] == "renamed"
    assert after.where("report_day = '2022-05-30'").count() == second.count()


def _zip(text: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("Bezirke.csv", text)
    return buffer.getvalue()


def test_scan_archives_by_selector(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing", "feed")
    os.makedirs(folder)
    # Made-up archives of a made-up feed.
    names = ["data_2021-03-01T08:00:00.aa-01.zip", "data (3).zip", "data.zip", "notes.txt"]
    for name in names:
        with open(os.path.join(folder, name), "wb") as out:
            out.write(_zip("Bezirk;Anzahl;Anzahl_Inzidenz;GKZ;Timestamp\nA;1;1,0;1;2021-03-01T08:00:00\n"))
    landing = os.path.join(scratch_dir, "landing")
    counts = {sel: scan_archives(spark, landing, sel, LOCAL_FILES).count() for sel in ("all", "*", "old", "aa-01")}
    assert counts == {"all": 3, "*": 1, "old": 1, "aa-01": 1}
    tagged = scan_archives(spark, landing, "aa-01", LOCAL_FILES).first()
    assert tagged.batch_id == "aa-01" and tagged.size_bytes == len(tagged.content)
