"""District archive ingest against a plain-Python model of the same rules."""

from __future__ import annotations

import csv
import io
import math
import os
import re
import shutil
import zipfile
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from counterflow.plans import ingest
from counterflow.plans.loading import load_district_archives
from tests.oracle import assert_same_rows

INT_RE = re.compile(r"[ \t]*([+-]?[0-9]+)[ \t]*")
DEC_RE = re.compile(r"[ \t]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*")
TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?")
FIELDS = ["bezirk", "anzahl", "anzahl_inzidenz", "gkz", "timestamp"]


def _batch(name):
    m = re.search(r"\.([^.]+)\.zip", name) or re.search(r"\(([0-9]+)\)\.zip", name)
    return m.group(1) if m else None


def _int(text):
    m = INT_RE.fullmatch(text or "")
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**63 <= v < 2**63 else None


def _dec(text):
    if text is None:
        return None
    m = DEC_RE.fullmatch(text.replace(",", ".", 1))
    if not m:
        return None
    v = float(m.group(1))
    return v if math.isfinite(v) else None


def _time(text):
    if text is None or not TIME_RE.fullmatch(text):
        return None
    whole, _, fraction = text.partition(".")
    try:
        return datetime.fromisoformat(whole + ("." + fraction[:6].ljust(6, "0") if fraction else ""))
    except ValueError:
        return None


class Model:
    """The load rules, written out record by record."""

    def __init__(self, tables_dir):
        con = duckdb.connect()
        self.files = con.execute(
            f"SELECT path, modified_at, content FROM '{tables_dir}/district_archives.parquet' ORDER BY path").fetchall()
        stored = con.execute(f"SELECT batch_id, area_id, observed_at FROM '{tables_dir}/district_counts.parquet'").fetchall()
        self.stored_batches = {b for b, _, _ in stored if b is not None}
        self.stored_keys = {(a, o) for _, a, o in stored}
        self.listing, self.records, self.errors = [], [], []
        for path, modified_at, content in self.files:
            name = path.rsplit("/", 1)[-1]
            bid = _batch(name)
            in_all = name.endswith(".zip")
            self.listing.append((path, name, bid, bool(bid and bid.isdigit()) if bid else False, in_all,
                                 bool(re.search(r"\(.*\)\.zip$", name))))
            if not (in_all and bid):
                continue
            try:
                z = zipfile.ZipFile(io.BytesIO(content))
                if "Bezirke.csv" not in z.namelist():
                    self.errors.append((path, bid, "missing_member"))
                    continue
                data = z.read("Bezirke.csv")
            except Exception:
                self.errors.append((path, bid, "unreadable"))
                continue
            text = data.decode("utf-8", errors="replace").removeprefix("\ufeff")
            rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r]
            header = [h.lower() for h in rows[0]] if rows else []
            extra = [h for h in header if h not in FIELDS]
            for no, r in enumerate(rows[1:], start=1):
                value = {f: (r[header.index(f)] if f in header and header.index(f) < len(r) else None) for f in FIELDS}
                self.records.append((path, bid, no, value["bezirk"], value["anzahl"], value["anzahl_inzidenz"],
                                     value["gkz"], value["timestamp"], extra))

    def conformed(self):
        valid, rejected = [], []
        for path, bid, no, name, total, rate, area, ts, extra in self.records:
            t, r, a, o = _int(total), _dec(rate), _int(area), _time(ts)
            ok = not extra and name not in (None, "") and None not in (t, r, a, o)
            (valid if ok else rejected).append((path, no, bid, name, t, r, a, o))
        return valid, rejected

    def first_per_key(self, rows):
        first = {}
        for row in sorted(rows, key=lambda x: (x[0].encode(), x[1])):
            first.setdefault((row[6], row[7]), row)
        return list(first.values())

    def load(self):
        firsts = {}
        for path, _, bid, _, in_all, _ in self.listing:
            if in_all and bid:
                firsts.setdefault(bid, path)
                if path.encode() < firsts[bid].encode():
                    firsts[bid] = path
        read_paths = {p for b, p in firsts.items() if b not in self.stored_batches}
        valid, _ = self.conformed()
        chosen = self.first_per_key([v for v in valid if v[0] in read_paths])
        return [c for c in chosen if (c[6], c[7]) not in self.stored_keys], firsts, read_paths


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    tables = small_dir if request.param == "small" else odd_dir
    return tables, Model(tables)


VALID_COLUMNS = ["path", "record_no", "batch_id", "area_name", "total", "rate", "area_id", "observed_at"]


def test_listing(spark, case):
    tables, model = case
    expected = pd.DataFrame(model.listing, columns=["path", "file_name", "batch_id", "is_backfill", "in_all", "in_old"])
    assert_same_rows(ingest.archive_listing(spark, tables).toPandas(), expected)


def test_records_and_errors(spark, case):
    tables, model = case
    cols = ["path", "batch_id", "record_no", "area_name_text", "total_text", "rate_text", "area_id_text",
            "observed_at_text", "extra_columns"]
    assert_same_rows(ingest.district_csv_records(spark, tables).toPandas(), pd.DataFrame(model.records, columns=cols))
    assert_same_rows(ingest.archive_read_errors(spark, tables).toPandas(),
                     pd.DataFrame(model.errors, columns=["path", "batch_id", "error"]))


def test_conform_and_quarantine(spark, case):
    tables, model = case
    valid, rejected = model.conformed()
    assert_same_rows(ingest.conform_district_rows(spark, tables).toPandas(), pd.DataFrame(valid, columns=VALID_COLUMNS))
    got = ingest.quarantine_district_rows(spark, tables).toPandas()
    assert sorted(zip(got.path, got.record_no)) == sorted((r[0], r[1]) for r in rejected)
    assert got.reason.notna().all()


def test_first_reading_and_new_rows(spark, case):
    tables, model = case
    valid, _ = model.conformed()
    first = model.first_per_key(valid)
    assert_same_rows(ingest.first_reading_per_key(spark, tables).toPandas(), pd.DataFrame(first, columns=VALID_COLUMNS))
    new = [r for r in first if (r[6], r[7]) not in model.stored_keys]
    assert_same_rows(ingest.new_district_rows(spark, tables).toPandas(), pd.DataFrame(new, columns=VALID_COLUMNS))


def test_load_and_audit(spark, case):
    tables, model = case
    appended, firsts, read_paths = model.load()
    expected = pd.DataFrame([(r[3], r[4], r[5], r[6], r[7], r[2]) for r in appended],
                            columns=["area_name", "total", "rate", "area_id", "observed_at", "batch_id"])
    assert_same_rows(ingest.load_district_archives(spark, tables).toPandas(), expected)
    audit = ingest.ingest_audit(spark, tables).toPandas().set_index("path")
    assert len(audit) == len(model.files)
    inserted = pd.Series([r[0] for r in appended]).value_counts()
    errors = {p: e for p, _, e in model.errors}
    for path, _, bid, _, in_all, _ in model.listing:
        row = audit.loc[path]
        if not (in_all and bid):
            assert row.status == "ignored"
        elif path not in read_paths:
            assert row.status == "skipped"
        elif path in errors:
            assert row.status == errors[path]
        else:
            assert row.status == "read"
            assert row.inserted == inserted.get(path, 0)
            assert row.records == row.inserted + row.duplicates + row.rejected


def test_lateness(spark, case):
    tables, model = case
    landed = {path: modified_at for path, modified_at, _ in model.files}
    expected = {}
    for path, _, _, _, _, _, _, ts, _ in model.records:
        parsed = _time(ts)
        current = expected.setdefault(path, None)
        if parsed is not None and (current is None or parsed > current):
            expected[path] = parsed
    got = {r.path: r for r in ingest.archive_lateness(spark, tables).collect()}
    assert set(got) == set(expected)
    for path, published in expected.items():
        row = got[path]
        assert row.published_at == published
        if published is None:
            assert row.lateness_hours is None
        else:
            hours = (landed[path].replace(tzinfo=None) - published).total_seconds() / 3600
            assert abs(row.lateness_hours - hours) < 1e-9


def test_distinct_and_unloaded_archives(spark, case):
    tables, model = case
    groups = {}
    for path, _, bid, backfill, in_all, _ in model.listing:
        if in_all and bid:
            groups.setdefault(bid, []).append((path, backfill))
    expected = [(b, min((p for p, _ in v), key=str.encode), len(v), v[0][1]) for b, v in groups.items()]
    got = ingest.distinct_archives(spark, tables).toPandas()
    assert_same_rows(got, pd.DataFrame(expected, columns=["batch_id", "first_path", "copies", "is_backfill"]))
    unloaded = [(b, p, f) for b, p, _, f in expected if b not in model.stored_batches]
    assert_same_rows(ingest.unloaded_archives(spark, tables).toPandas(),
                     pd.DataFrame(unloaded, columns=["batch_id", "first_path", "is_backfill"]))


def test_writer_is_idempotent(spark, small_dir, scratch_dir):
    """Loading twice appends once; the audit and quarantine are written."""
    table = Path(scratch_dir) / "district_counts"
    table.mkdir()
    shutil.copy(Path(small_dir) / "district_counts.parquet", table / "part-00000.parquet")
    files = spark.read.parquet(f"{small_dir}/district_archives.parquet")
    expected = ingest.load_district_archives(spark, small_dir).count()
    first = load_district_archives(spark, files, str(table), f"{scratch_dir}/quarantine", f"{scratch_dir}/audit")
    assert first.appended == expected > 0
    second = load_district_archives(spark, files, str(table), f"{scratch_dir}/quarantine", f"{scratch_dir}/audit")
    assert second.appended == 0
    stored = spark.read.parquet(str(table))
    assert stored.count() == stored.dropDuplicates(["area_id", "observed_at"]).count() + (
        spark.read.parquet(f"{small_dir}/district_counts.parquet").count()
        - spark.read.parquet(f"{small_dir}/district_counts.parquet").dropDuplicates(["area_id", "observed_at"]).count())
    audit = spark.read.parquet(f"{scratch_dir}/audit")
    assert audit.where("status = 'read'").count() > 0


def test_content_drift(spark, case):
    tables, model = case
    digests = {}
    for path, _, content in model.files:
        name = path.rsplit("/", 1)[-1]
        bid = _batch(name)
        if name.endswith(".zip") and bid:
            digests.setdefault(bid, []).append((path, content))
    expected = {b: sorted(p for p, _ in v) for b, v in digests.items() if len({c for _, c in v}) > 1}
    got = {r.batch_id: list(r.paths) for r in ingest.archive_content_drift(spark, tables).collect()}
    assert got == expected


def test_rerun_with_a_lost_audit_appends_nothing(spark, small_dir, scratch_dir):
    """Rows written but no audit (a stop in between): reruns append nothing and write the audit."""
    table = Path(scratch_dir) / "table"
    table.mkdir()
    shutil.copy(Path(small_dir) / "district_counts.parquet", table / "part-00000.parquet")
    files = spark.read.parquet(f"{small_dir}/district_archives.parquet")
    first = load_district_archives(spark, files, str(table), f"{scratch_dir}/q1", f"{scratch_dir}/a1")
    assert first.appended > 0
    # Same table, but the audit of that load is lost: a fresh audit location.
    again = load_district_archives(spark, files, str(table), f"{scratch_dir}/q2", f"{scratch_dir}/a2")
    assert again.appended == 0
    audit = spark.read.parquet(f"{scratch_dir}/a2")
    assert audit.select("path").distinct().count() == files.count()
    assert load_district_archives(spark, files, str(table), f"{scratch_dir}/q2", f"{scratch_dir}/a2").appended == 0


def test_split_load_equals_single_load(spark, small_dir, scratch_dir):
    """Loading the archives in two path-ordered halves stores the same rows as one load."""
    files = spark.read.parquet(f"{small_dir}/district_archives.parquet")
    paths = sorted((r.path for r in files.select("path").collect()), key=str.encode)
    cut = paths[len(paths) // 2]
    tables = {}
    for name, parts in (("once", [files]), ("split", [files.where(F.col("path") < cut), files.where(F.col("path") >= cut)])):
        table = Path(scratch_dir) / name
        table.mkdir()
        shutil.copy(Path(small_dir) / "district_counts.parquet", table / "part-00000.parquet")
        for part in parts:
            load_district_archives(spark, part, str(table), f"{scratch_dir}/{name}_q", f"{scratch_dir}/{name}_a")
        tables[name] = spark.read.parquet(str(table)).toPandas()
    assert_same_rows(tables["split"], tables["once"])


def test_day_partitioned_table(spark, small_dir, scratch_dir):
    """A day-partitioned table stores the same rows, reruns append nothing, and layouts are not mixed."""
    from counterflow.functions import on_days
    from counterflow.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

    files = spark.read.parquet(f"{small_dir}/district_archives.parquet")
    flat, by_day = f"{scratch_dir}/flat", f"{scratch_dir}/by_day"
    load_district_archives(spark, files, flat, f"{scratch_dir}/q1", f"{scratch_dir}/a1")
    first = load_district_archives(spark, files, by_day, f"{scratch_dir}/q2", f"{scratch_dir}/a2", partition_by_day=True)
    assert first.appended > 0
    assert any(name.startswith("day=") for name in os.listdir(by_day))
    again = load_district_archives(spark, files, by_day, f"{scratch_dir}/q2", f"{scratch_dir}/a2")
    assert again.appended == 0
    read = spark.read.schema(SNAPSHOT_SCHEMA).parquet(by_day)
    assert_same_rows(read.select(*SNAPSHOT_COLUMNS).toPandas(), spark.read.parquet(flat).toPandas())
    with pytest.raises(ValueError, match="partitioned by day"):
        load_district_archives(spark, files, by_day, f"{scratch_dir}/q2", f"{scratch_dir}/a2", partition_by_day=False)
    from datetime import date
    pruned = read.where(on_days("day", [(date(2022, 5, 1), date(2022, 5, 3))]))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
