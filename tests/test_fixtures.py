"""Small hand-built inputs with known answers: gaps, renames, ties, edge forecasts, archives."""

from __future__ import annotations

import io
import zipfile
from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from counterflow.operators import forecast as fc
from counterflow.operators import incidence as inc
from counterflow.plans.loading import load_district_archives, plan_district_load
from counterflow.schemas import PROGRESS_COLUMNS, PROGRESS_SCHEMA, SNAPSHOT_SCHEMA
from counterflow.sources import archives as arc


def _readings(spark, rows):
    data = [(name, total, rate, area, datetime.fromisoformat(ts), None) for area, name, ts, total, rate in rows]
    return spark.createDataFrame(data, SNAPSHOT_SCHEMA)


# Made-up districts: two readings in a day, a later lower reading, a gap, a zero rate, a rounding tie.
INCIDENCE_ROWS = [
    (101, "Alpha", "2021-03-01T08:00:00", 10, 20.0),
    (101, "Alpha", "2021-03-01T20:00:00", 12, 24.0),
    (101, "Alpha", "2021-03-02T08:00:00", 15, 30.0),
    (101, "Alpha", "2021-03-02T20:00:00", 14, 28.0),
    (101, "Alpha", "2021-03-03T08:00:00", 13, 26.0),
    (101, "Alpha", "2021-03-05T08:00:00", 20, 40.0),
    (101, "Alpha", "2021-03-06T08:00:00", 26, 52.0),
    (101, "Alpha", "2021-03-09T08:00:00", 30, 60.0),
    (101, "Alpha", "2021-03-10T08:00:00", 31, 62.0),
    (102, "Böhmfeld", "2021-03-01T08:00:00", 0, 0.0),
    (102, "Böhmfeld", "2021-03-02T08:00:00", 2, 10.0),
    (102, "Böhmfeld", "2021-03-03T08:00:00", 5, 25.0),
    (103, "Tie", "2021-03-01T08:00:00", 1, 64.0),
]


def _by(rows, *keys):
    return sorted(tuple(r[k] for k in keys) for r in rows)


def test_incidence_chain(spark):
    readings = _readings(spark, INCIDENCE_ROWS)
    with_population = inc.implied_population(readings)
    assert with_population.count() == 12
    assert {r.area_id: r.population for r in with_population.collect()} == {101: 50000, 102: 20000, 103: 1562}
    daily = inc.daily_peak(with_population)
    assert daily.count() == 10
    assert _by(daily.where("area_id = 101 and day < '2021-03-03'").collect(), "day", "total") == [
        (date(2021, 3, 1), 12), (date(2021, 3, 2), 15)]
    deltas = inc.daily_delta(daily).collect()
    assert _by(deltas, "area_id", "day", "total_diff") == [
        (101, date(2021, 3, 2), 3), (101, date(2021, 3, 3), -2), (101, date(2021, 3, 6), 6),
        (101, date(2021, 3, 10), 1), (102, date(2021, 3, 3), 3)]
    assert all(abs(r.rate_diff - (2 if r.area_id == 101 else 5) * r.total_diff) < 1e-9 for r in deltas)
    rolling = inc.rolling_incidence(daily).collect()
    assert _by(rolling, "area_id", "day", "total_diff") == [
        (101, date(2021, 3, 3), 3), (101, date(2021, 3, 5), 1), (101, date(2021, 3, 6), 1),
        (101, date(2021, 3, 9), 7), (101, date(2021, 3, 10), 4)]
    deltas_df = inc.daily_delta(daily)
    expected = {1: {101: 1}, 5: {101: 7}, 7: {101: 5, 102: 3}, 14: {101: 8, 102: 3}}
    for days, totals in expected.items():
        got = {r.area_id: r.total_diff for r in inc.trailing_totals(deltas_df, days, date(2021, 3, 10)).collect()}
        assert got == totals


# Made-up district 104, renamed from "Old" to "New" during 2021-03-02; rate equals total.
RENAME_ROWS = [
    (104, "Old", "2021-03-01T08:00:00", 10, 10.0),
    (104, "Old", "2021-03-02T08:00:00", 12, 12.0),
    (104, "New", "2021-03-02T20:00:00", 13, 13.0),
    (104, "New", "2021-03-03T08:00:00", 20, 20.0),
    (104, "New", "2021-03-04T08:00:00", 21, 21.0),
]


def test_rename_splits_by_name(spark):
    daily = inc.daily_peak(inc.implied_population(_readings(spark, RENAME_ROWS)))
    assert _by(inc.daily_delta(daily).collect(), "area_name", "day", "total_diff") == [
        ("New", date(2021, 3, 2), 3), ("New", date(2021, 3, 3), 7), ("New", date(2021, 3, 3), 8),
        ("New", date(2021, 3, 4), 1), ("Old", date(2021, 3, 2), 2)]
    assert _by(inc.rolling_incidence(daily).collect(), "area_name", "day", "total_diff") == [
        ("New", date(2021, 3, 3), 3), ("New", date(2021, 3, 4), 18),
        ("Old", date(2021, 3, 3), 2), ("Old", date(2021, 3, 4), 2)]
    # Per code the rename disappears: one value per day.
    by_code = inc.daily_delta_by_code(inc.daily_by_code(inc.implied_population(_readings(spark, RENAME_ROWS))))
    assert _by(by_code.collect(), "day", "total_diff", "area_name") == [
        (date(2021, 3, 2), 3, "New"), (date(2021, 3, 3), 7, "New"), (date(2021, 3, 4), 1, "New")]


def _progress(spark, rows):
    data = []
    for region, population, day, started in rows:
        values = {c: None for c in PROGRESS_COLUMNS}
        values.update(reported_at=datetime(day.year, day.month, day.day, 12, tzinfo=timezone.utc), region_id=region,
                      population=population, region_name=f"region {region}", started=started,
                      started_pct=None if population is None else started * 100.0 / population)
        data.append(Row(**values))
    return spark.createDataFrame(data, PROGRESS_SCHEMA)


# Made-up regions: ordinary, stalled, falling, missing history, target passed, unknown population.
FORECAST_ROWS = [
    (region, population, day, started)
    for region, population, values in [
        (10, 1000, (100, 250, 320)), (1, 500, (40, 100, 100)), (2, 500, (109, 103, 100)),
        (3, 500, (None, None, 100)), (4, 100, (20, 80, 110)), (0, None, (1, 5, 9))]
    for day, started in zip((date(2021, 4, 2), date(2021, 4, 23), date(2021, 4, 30)), values)
    if started is not None
]
AS_OF = datetime(2021, 5, 1, 12, 0, 0, tzinfo=timezone.utc)


@pytest.mark.parametrize("days, expected", [
    (7, {10: (70, 68, 68.0, datetime(2021, 7, 8, 12)), 1: (0, None, None, None),
         2: (-3, -933, -933.333333, datetime(2018, 10, 11, 12)), 4: (30, -2, -2.333333, datetime(2021, 4, 29, 12)),
         0: (4, None, None, None)}),
    (28, {10: (220, 86, 86.545455, datetime(2021, 7, 26, 12)), 1: (60, 186, 186.666667, datetime(2021, 11, 3, 12)),
          2: (-9, -1244, -1244.444444, datetime(2017, 12, 4, 12)), 4: (90, -3, -3.111111, datetime(2021, 4, 28, 12)),
          0: (8, None, None, None)}),
])
def test_forecast_edges(spark, days, expected):
    done = fc.completion_dates(fc.estimates(_progress(spark, FORECAST_ROWS), days, AS_OF), AS_OF)
    rows = {r.region_id: r for r in done.collect()}
    assert set(rows) == set(expected)
    for region, (gain, est_days, pct_days, est_date) in expected.items():
        row = rows[region]
        assert row.started_diff == gain
        assert row.started_est_days == est_days
        if pct_days is None:
            assert row.started_pct_est_days is None
        else:
            assert abs(row.started_pct_est_days - pct_days) < 1e-6
        assert row.started_est_date == est_date
    if days == 28:
        assert rows[10].started_pct_est_date == datetime(2021, 7, 27, 1, 5, 27)


def test_forecast_report_figures(spark):
    report = {r.region_id: r for r in fc.forecast_report(_progress(spark, FORECAST_ROWS), AS_OF).collect()}
    row = report[10]
    assert (row.population, row.reached, row.remaining, row.start_value, row.gain, row.days_left) == (
        1000, 320, 680, 100, 220, 86)
    assert abs(row.gain_per_day - 7.857143) < 1e-6
    assert row.done_text == "26.07.2021"
    assert 3 not in report


def _zip(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


HEADER = "Bezirk;Anzahl;Anzahl_Inzidenz;GKZ;Timestamp\r\n"


def _landed(spark, files):
    rows = [(f"landing/feed/{name}", datetime(2021, 3, 3, i), len(content), content)
            for i, (name, content) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, size_bytes bigint, content binary")


# Made-up archives of a made-up feed.
ARCHIVES = [
    ("data (10).zip", _zip({"Bezirke.csv": (HEADER + "Kzero;7;7,0;900;2021-02-01T08:00:00\r\n").encode()})),
    ("data (2).zip", _zip({"Bezirke.csv": (HEADER + "Kzero;8;8,0;900;2021-02-01T08:00:00\r\n").encode()})),
    ("data.zip", _zip({"Bezirke.csv": HEADER.encode()})),
    ("data_2021-03-01T08:00:00.aa-01.zip", _zip({"Bezirke.csv": "\ufeff".encode() + (
        HEADER + "Kärnten-Ost;10;12,5;901;2021-03-01T08:00:00\r\n\"Zwei; Eins\";4;3,5;902;2021-03-01T08:00:00\r\n"
    ).encode()})),
    ("data_2021-03-01T09:00:00.aa-01.zip", _zip({"Bezirke.csv": "\ufeff".encode() + (
        HEADER + "Kärnten-Ost;10;12,5;901;2021-03-01T08:00:00\r\n\"Zwei; Eins\";4;3,5;902;2021-03-01T08:00:00\r\n"
    ).encode()})),
    ("data_2021-03-02T08:00:00.aa-02.zip", _zip({"Bezirke.csv": (
        "GKZ;Timestamp;Bezirk;Anzahl;Anzahl_Inzidenz\n901;2021-03-01T08:00:00;Kärnten-Ost;11;13,0\n"
        "903;2021-03-02T08:00:00;Drei;;1,0\n903;2021-03-02T08:00:00;Drei;3;1,0\n").encode()})),
    ("data_2021-03-03T08:00:00.bad.zip", b"PK\x03\x04 truncated"),
    ("data_2021-03-03T09:00:00.other.zip", _zip({"Gemeinden.csv": b"x"})),
    ("data_2021-03-03T10:00:00.extra.zip", _zip({"Bezirke.csv": (
        "Bezirk;Anzahl;Anzahl_Inzidenz;GKZ;Timestamp;AnzahlTot\nVier;1;1,0;904;2021-03-03T08:00:00;0\n").encode()})),
]


def test_archive_selectors(spark):
    listing = arc.archive_listing(_landed(spark, ARCHIVES[:6]))
    assert arc.select_archives(listing, "all").count() == 6
    assert arc.select_archives(listing, "*").count() == 3
    assert arc.select_archives(listing, "old").count() == 2
    assert arc.select_archives(listing, "aa-02").count() == 1
    backfill = {r.file_name: (r.batch_id, r.is_backfill) for r in listing.collect()}
    assert backfill["data (10).zip"] == ("10", True)
    assert backfill["data.zip"] == (None, False)


def test_archive_load_rules(spark, scratch_dir):
    files = _landed(spark, ARCHIVES)
    empty = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    plan = plan_district_load(files, empty)
    audit = {r.path.rsplit("/", 1)[1]: r for r in plan.audit.collect()}
    assert (audit["data (10).zip"].status, audit["data (10).zip"].inserted) == ("read", 1)
    assert (audit["data (2).zip"].status, audit["data (2).zip"].duplicates) == ("read", 1)
    assert audit["data.zip"].status == "ignored"
    assert audit["data_2021-03-01T08:00:00.aa-01.zip"].inserted == 2
    assert audit["data_2021-03-01T09:00:00.aa-01.zip"].status == "skipped"
    last = audit["data_2021-03-02T08:00:00.aa-02.zip"]
    assert (last.records, last.inserted, last.duplicates, last.rejected) == (3, 1, 1, 1)
    assert audit["data_2021-03-03T08:00:00.bad.zip"].status == "unreadable"
    assert audit["data_2021-03-03T09:00:00.other.zip"].status == "missing_member"
    assert audit["data_2021-03-03T10:00:00.extra.zip"].rejected == 1
    rows = {(r.area_id, r.area_name, r.total, r.rate) for r in plan.appended.collect()}
    assert rows == {(900, "Kzero", 7, 7.0), (901, "Kärnten-Ost", 10, 12.5), (902, "Zwei; Eins", 4, 3.5),
                    (903, "Drei", 3, 1.0)}
    table = str(Path(scratch_dir) / "table")
    first = load_district_archives(spark, files, table, f"{scratch_dir}/q", f"{scratch_dir}/a")
    again = load_district_archives(spark, files, table, f"{scratch_dir}/q", f"{scratch_dir}/a")
    assert (first.appended, again.appended) == (4, 0)
    reasons = {r.reason for r in spark.read.parquet(f"{scratch_dir}/q").collect()}
    assert {"bad total", "unknown column", "unreadable", "missing_member"} <= reasons
    assert spark.read.parquet(table).where(F.col("area_id") == 900).first().batch_id == "10"


def test_strict_mode_rejects_zero_gain(spark):
    diff = fc.period_diff(_progress(spark, FORECAST_ROWS), 7, AS_OF)
    with pytest.raises(Exception, match="no gain in started for region 1"):
        fc.days_to_target(diff, 7, ["started"], strict=True).collect()
    assert fc.days_to_target(diff.where("region_id <> 1"), 7, ["started"], strict=True).count() == 4


def test_calendar_edges(spark):
    from counterflow.functions import day_of, elapsed, parse_zoned_time

    texts = spark.createDataFrame(
        [("2021-04-30T00:30:00+02:00", "2021-03-23T23:59:59+01:00", "2021-03-30T23:59:59+02:00")], "a string, b string, c string")
    row = texts.select(
        day_of(parse_zoned_time("a"), "Europe/Vienna").alias("vienna"),
        day_of(parse_zoned_time("a"), "UTC").alias("utc"),
        elapsed(parse_zoned_time("c"), parse_zoned_time("b")).alias("gap"),
    ).first()
    assert row.vienna == date(2021, 4, 30) and row.utc == date(2021, 4, 29)
    assert row.gap.days == 6 and row.gap.seconds == 23 * 3600
    # Made-up region: a 28-day comparison across February counts plain days.
    rows = [(5, 1000, date(2021, 2, 14), 10), (5, 1000, date(2021, 3, 14), 38)]
    diff = fc.period_diff(_progress(spark, rows), 28, datetime(2021, 3, 15, 12, tzinfo=timezone.utc))
    assert [(r.region_id, r.started_diff) for r in diff.collect()] == [(5, 28)]


def test_long_forms_of_the_period_comparison_agree(spark, medium_dir):
    progress = spark.read.parquet(f"{medium_dir}/progress_rows.parquet")
    as_of = datetime(2022, 6, 1, 12, tzinfo=timezone.utc)
    for days in (7, 28):
        wide = fc.period_diff_long(fc.period_diff(progress, days, as_of))
        narrow = fc.period_diff_measures(progress, days, as_of)
        assert sorted(map(tuple, wide.collect())) == sorted(map(tuple, narrow.collect()))
