"""Landed progress deliveries: header mapping and record tokenising.

A delivery is ``;``-separated UTF-8 text with a header. Its names are mapped
to stored columns (case ignored): the fixed names below, cohort names
``Gruppe<age>_<SEX>_<dose>`` and product names
``EingetrageneImpfungen<Product>_<dose>``. Some deliveries label the dose-2
under-24 triple as dose 1, so the second occurrence of each of those three
names is read as dose 2.

Tokenising runs on executors with ``mapInArrow`` (one pass per file, the
header mapped once per file); typing and validation happen in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterflow.schemas import PROGRESS_COLUMNS
from counterflow.sources.archives import csv_records, row_batches
from counterflow.sources.tables import in_pieces, joined_pieces, spread_files

# Fixed header names of the feed (lower case) and the stored columns they load into.
FIXED_NAMES = {
    "datum": "reported_at",
    "bundeslandid": "region_id",
    "bevölkerung": "population",
    "name": "region_name",
    "eingetrageneimpfungen": "doses",
    "eingetrageneimpfungenpro100": "doses_pct",
    "teilgeimpfte": "started",
    "teilgeimpftepro100": "started_pct",
    "vollimmunisierte": "completed",
    "vollimmunisiertepro100": "completed_pct",
}
# Age labels of the feed's cohort names and the stored age groups.
FEED_AGE_GROUPS = {
    "<24": "0_24",
    "_25-34": "25_34",
    "_35-44": "35_44",
    "_45-54": "45_54",
    "_55-64": "55_64",
    "_65-74": "65_74",
    "_75-84": "75_84",
    "_>84": "85_up",
}
COHORT_NAME = re.compile(r"^gruppe(<24|_25-34|_35-44|_45-54|_55-64|_65-74|_75-84|_>84)_([mwd])_([12])$")
PRODUCT_NAME = re.compile(r"^eingetrageneimpfungen(biontechpfizer|moderna|astrazeneca)_([12])$")
# The under-24 dose-1 names that some deliveries repeat for dose 2.
MISLABELLED = ("gruppe<24_m_1", "gruppe<24_w_1", "gruppe<24_d_1")

RAW_FIELDS = [f"{c}_text" for c in PROGRESS_COLUMNS]
PARSED_SCHEMA = ("path string, record_no bigint, header_repaired boolean, "
                 + ", ".join(f"{f} string" for f in RAW_FIELDS))
HEADER_SCHEMA = "path string, position int, raw_name string, column string"


def stored_column(name: str) -> str | None:
    """The stored column a (lower-case, already repaired) header name loads into."""
    if name in FIXED_NAMES:
        return FIXED_NAMES[name]
    match = COHORT_NAME.match(name)
    if match:
        age, sex, dose = match.groups()
        return f"cohort_{FEED_AGE_GROUPS[age]}_{sex}_{dose}"
    match = PRODUCT_NAME.match(name)
    if match:
        return f"product_{match.group(1)}_{match.group(2)}"
    return None


def map_header(header: list[str]) -> tuple[list[str | None], bool]:
    """Stored column per header field, and whether the dose-2 triple was repaired."""
    lowered = [h.lower() for h in header]
    repaired = all(lowered.count(name) >= 2 for name in MISLABELLED)
    seen: set[str] = set()
    columns = []
    for name in lowered:
        if name in MISLABELLED and name in seen:
            name = name[:-1] + "2"
        seen.add(name)
        columns.append(stored_column(name))
    return columns, repaired


def _parse_rows(path: str, content: Iterator[pa.Buffer | None]) -> Iterator[tuple]:
    header, records = csv_records(filter(None, content))
    columns, repaired = map_header(header)
    slots = {c: i for i, c in enumerate(PROGRESS_COLUMNS)}
    targets = [(position, slots[c]) for position, c in enumerate(columns) if c is not None]
    yield (path, 0, repaired, *([None] * len(PROGRESS_COLUMNS)))
    for number, record in enumerate(records, start=1):
        values: list[str | None] = [None] * len(PROGRESS_COLUMNS)
        for position, slot in targets:
            if position < len(record) and record[position] != "":
                values[slot] = record[position]
        yield (path, number, repaired, *values)


_PARSED_ARROW = pa.schema([("path", pa.string()), ("record_no", pa.int64()), ("header_repaired", pa.bool_()),
                           *[(f, pa.string()) for f in RAW_FIELDS]])


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for path, content in joined_pieces(batches) for row in _parse_rows(path, content))
    return row_batches(rows, _PARSED_ARROW)


def tokenize_deliveries(files: DataFrame) -> DataFrame:
    """Each delivery's status row (``record_no = 0``) and its records as text.

    Record fields are placed under ``<stored column>_text``; empty fields and
    names the header lacks are NULL.
    """
    return in_pieces(spread_files(files.select("path", "content"))).mapInArrow(_parse_batches, PARSED_SCHEMA)


_HEADER_ARROW = pa.schema([("path", pa.string()), ("position", pa.int32()), ("raw_name", pa.string()), ("column", pa.string())])


def _header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    headers = ((path, csv_records(filter(None, content))[0]) for path, content in joined_pieces(batches))
    rows = ((path, position, *names) for path, header in headers
            for position, names in enumerate(zip(header, map_header(header)[0]), start=1))
    return row_batches(rows, _HEADER_ARROW)


def header_map(files: DataFrame) -> DataFrame:
    """One row per delivery and header field with the stored column it loads into."""
    return in_pieces(spread_files(files.select("path", "content"))).mapInArrow(_header_batches, HEADER_SCHEMA)


def delivery_records(tokens: DataFrame) -> DataFrame:
    return tokens.where(F.col("record_no") > 0)
