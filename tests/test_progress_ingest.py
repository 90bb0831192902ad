"""Progress delivery ingest against a plain-Python model of the same rules."""

from __future__ import annotations

import csv
import io
import math
import re
import shutil
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from counterflow.plans import ingest
from counterflow.plans.loading import UnparsableDeliveryError, load_progress_timeline
from counterflow.schemas import PROGRESS_COLUMNS, PROGRESS_MEASURES
from tests.oracle import assert_same_rows

INT_RE = re.compile(r"[ \t]*([+-]?[0-9]+)[ \t]*")
DEC_RE = re.compile(r"[ \t]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*")
ZONED_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})")
AGES = {"<24": "0_24", "_25-34": "25_34", "_35-44": "35_44", "_45-54": "45_54", "_55-64": "55_64",
        "_65-74": "65_74", "_75-84": "75_84", "_>84": "85_up"}
FIXED = {"datum": "reported_at", "bundeslandid": "region_id", "bevölkerung": "population", "name": "region_name",
         "eingetrageneimpfungen": "doses", "eingetrageneimpfungenpro100": "doses_pct", "teilgeimpfte": "started",
         "teilgeimpftepro100": "started_pct", "vollimmunisierte": "completed",
         "vollimmunisiertepro100": "completed_pct"}


def _column(name):
    if name in FIXED:
        return FIXED[name]
    for age, stored in AGES.items():
        for sex in "mwd":
            for dose in "12":
                if name == f"gruppe{age}_{sex}_{dose}":
                    return f"cohort_{stored}_{sex}_{dose}"
    for product in ("biontechpfizer", "moderna", "astrazeneca"):
        for dose in "12":
            if name == f"eingetrageneimpfungen{product}_{dose}":
                return f"product_{product}_{dose}"
    return None


def _parse(column, text):
    """(ok, value) for one field; empty fields are NULL and fine."""
    if text is None:
        return True, None
    if column == "region_name":
        return True, text
    if column == "reported_at":
        if not ZONED_RE.fullmatch(text):
            return False, None
        m = re.fullmatch(r"(.{19})(?:\.([0-9]+))?(.*)", text)
        fraction = "." + m.group(2)[:6].ljust(6, "0") if m.group(2) else ""
        offset = m.group(3).replace("Z", "+00:00")
        return True, datetime.fromisoformat(m.group(1) + fraction + offset).astimezone(timezone.utc)
    if column.endswith("_pct"):
        m = DEC_RE.fullmatch(text)
        ok = bool(m) and math.isfinite(float(m.group(1)))
        return ok, float(m.group(1)) if ok else None
    m = INT_RE.fullmatch(text)
    return bool(m), int(m.group(1)) if m else None


class Model:
    def __init__(self, tables_dir):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        files = con.execute(f"SELECT path, content FROM '{tables_dir}/timeline_files.parquet' ORDER BY path").fetchall()
        stored = con.execute(f"SELECT * FROM '{tables_dir}/progress_rows.parquet'").df()
        self.stored = {}
        for row in stored.itertuples(index=False):
            key = (row.reported_at.to_pydatetime().astimezone(timezone.utc), int(row.region_id))
            self.stored.setdefault(key, {c: getattr(row, c) for c in PROGRESS_COLUMNS})
        self.headers, self.records, self.audit = [], [], {}
        seen = set()
        for path, content in sorted(files, key=lambda f: f[0].encode()):
            text = content.decode("utf-8").removeprefix("\ufeff")
            rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r]
            header = rows[0] if rows else []
            lowered = [h.lower() for h in header]
            triple = ["gruppe<24_m_1", "gruppe<24_w_1", "gruppe<24_d_1"]
            repaired = all(lowered.count(t) >= 2 for t in triple)
            columns, used = [], set()
            for name in lowered:
                if name in triple and name in used:
                    name = name[:-1] + "2"
                used.add(name)
                columns.append(_column(name))
            self.headers += [(path, i + 1, raw, col) for i, (raw, col) in enumerate(zip(header, columns))]
            counts = {"records": 0, "known": 0, "rejected": 0}
            for no, r in enumerate(rows[1:], start=1):
                fields = {c: None for c in PROGRESS_COLUMNS}
                for pos, col in enumerate(columns):
                    if col and pos < len(r) and r[pos] != "":
                        fields[col] = r[pos]
                parsed = {c: _parse(c, fields[c]) for c in PROGRESS_COLUMNS}
                ok = all(p[0] for p in parsed.values()) and fields["region_id"] and fields["reported_at"]
                values = {c: p[1] for c, p in parsed.items()}
                key_ok = parsed["reported_at"][1] is not None and parsed["region_id"][1] is not None
                key = (values["reported_at"], values["region_id"]) if key_ok else None
                known = key_ok and (key in self.stored or key in seen)
                if key_ok:
                    seen.add(key)
                outcome = "known" if known else ("new" if ok else "rejected")
                counts["records"] += 1
                counts["known"] += outcome == "known"
                counts["rejected"] += outcome == "rejected"
                self.records.append((path, no, fields, values, bool(ok), outcome, key))
            self.audit[path] = (counts, repaired)


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    tables = small_dir if request.param == "small" else odd_dir
    return tables, Model(tables)


def test_header_map(spark, case):
    tables, model = case
    expected = pd.DataFrame(model.headers, columns=["path", "position", "raw_name", "column"])
    assert_same_rows(ingest.timeline_header_map(spark, tables).toPandas(), expected)


def test_audit(spark, case):
    tables, model = case
    got = ingest.timeline_audit(spark, tables).toPandas().set_index("path")
    assert set(got.index) == set(model.audit)
    for path, (counts, repaired) in model.audit.items():
        row = got.loc[path]
        assert (row.records, row.known, row.rejected) == (counts["records"], counts["known"], counts["rejected"])
        assert row.new_rows == counts["records"] - counts["known"] - counts["rejected"]
        assert row.header_only == (counts["records"] == 0)
        assert row.header_repaired == repaired


def test_rejected_records(spark, case):
    tables, model = case
    expected = pd.DataFrame(
        [(p, n, f["region_id"], f["reported_at"], o == "known") for p, n, f, _, ok, o, _ in model.records if not ok],
        columns=["path", "record_no", "region_id_text", "reported_at_text", "known_key"])
    assert_same_rows(ingest.reject_progress_rows(spark, tables).toPandas(), expected)


def test_appended_long_form(spark, case):
    tables, model = case
    if any(o == "rejected" for *_, o, _ in model.records):
        with pytest.raises(Exception, match="unparsable progress record"):
            ingest.load_progress_timeline(spark, tables).collect()
        return
    rows = [(v["reported_at"].replace(tzinfo=None), v["region_id"], v["region_name"], m,
             None if v[m] is None else float(v[m]))
            for *_, v, ok, o, _ in model.records if o == "new" for m in PROGRESS_MEASURES]
    expected = pd.DataFrame(rows, columns=["reported_at", "region_id", "region_name", "measure", "value"])
    assert_same_rows(ingest.load_progress_timeline(spark, tables).toPandas(), expected)


def test_redelivery_diff(spark, case):
    tables, model = case
    first = {}
    expected = []
    values_cols = [c for c in PROGRESS_COLUMNS if c not in ("reported_at", "region_id")]
    for path, no, _, values, ok, _, key in model.records:
        if not ok:
            continue
        reference = model.stored.get(key)
        if reference is None:
            if key not in first:
                first[key] = values
                continue
            reference = first[key]

        def same(a, b):
            return (pd.isna(a) and pd.isna(b)) or (not pd.isna(a) and not pd.isna(b) and a == b)

        changed = [c for c in values_cols if not same(values[c], reference[c])]
        if changed:
            expected.append((path, no, values["region_id"], values["reported_at"].replace(tzinfo=None), changed))
    got = ingest.timeline_redelivery_diff(spark, tables).toPandas()
    assert_same_rows(got, pd.DataFrame(expected, columns=["path", "record_no", "region_id", "reported_at", "changed"]))


def test_writer_appends_once(spark, small_dir, scratch_dir):
    table = Path(scratch_dir) / "progress_rows"
    table.mkdir()
    shutil.copy(Path(small_dir) / "progress_rows.parquet", table / "part-00000.parquet")
    files = spark.read.parquet(f"{small_dir}/timeline_files.parquet")
    before = spark.read.parquet(str(table)).count()
    first = load_progress_timeline(spark, files, str(table), f"{scratch_dir}/audit")
    assert first.appended > 0
    assert spark.read.parquet(str(table)).count() == before + first.appended
    again = load_progress_timeline(spark, files, str(table), f"{scratch_dir}/audit")
    assert again.appended == 0


def test_writer_writes_nothing_on_failure(spark, scratch_dir):
    """A new key with an unparsable count stops the load before any write."""
    # A made-up delivery: one good record, then one with a non-numeric count.
    header = "Datum;BundeslandID;Teilgeimpfte\n"
    good = "2022-06-01T23:59:59+02:00;1;5\n"
    bad = "2022-06-02T23:59:59+02:00;1;abc\n"
    files = spark.createDataFrame(
        [("landing/feed/a.csv", datetime(2022, 6, 2), 0, (header + good + bad).encode())],
        "path string, modified_at timestamp, size_bytes bigint, content binary")
    table = f"{scratch_dir}/progress_rows"
    with pytest.raises(UnparsableDeliveryError):
        load_progress_timeline(spark, files, table, f"{scratch_dir}/audit")
    assert not Path(table).exists()
