"""Landed district archives: listing, batch ids, and the records of their CSV member.

A landed file is a row ``(path, modified_at, size_bytes, content)``, as read by
``read_landed_files`` or stored in a table of that shape. Listing needs only
``path``, so Parquet column pruning keeps ``content`` unread until an archive
is actually unpacked.

Unpacking runs on executors with ``mapInArrow``: each task opens its own
archives with ``zipfile`` and tokenises the member with ``csv``. Typing and
validation of the fields happen afterwards in the JVM (see ``operators.ingest``).
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import tempfile
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from counterflow.sources.tables import in_pieces, joined_pieces, read_landed_files, spread_files

DISTRICT_MEMBER = "Bezirke.csv"

# Header names of the district member (compared in lower case) and the text
# fields they fill: district name, cumulative count, count per 100,000,
# district code and observation time.
DISTRICT_FIELDS = {
    "bezirk": "area_name_text",
    "anzahl": "total_text",
    "anzahl_inzidenz": "rate_text",
    "gkz": "area_id_text",
    "timestamp": "observed_at_text",
}
TEXT_FIELDS = list(DISTRICT_FIELDS.values())

# An archive named ``<anything>.<tag>.zip`` carries a content tag; a numbered
# historical copy is named ``<anything>(<digits>).zip``.
TAG_PATTERN = r"\.([^.]+)\.zip"
COPY_PATTERN = r"\(([0-9]+)\)\.zip"

UNPACKED_SCHEMA = (
    "path string, batch_id string, record_no bigint, status string, "
    + ", ".join(f"{f} string" for f in TEXT_FIELDS)
    + ", extra_columns array<string>"
)

READ = "read"
UNREADABLE = "unreadable"
MISSING_MEMBER = "missing_member"


def file_name(path: Column | str = "path") -> Column:
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def batch_id(name: Column) -> Column:
    """The tag of ``.<tag>.zip``, else the number of ``(<n>).zip``, else NULL."""
    tag = F.nullif(F.regexp_extract(name, TAG_PATTERN, 1), F.lit(""))
    copy = F.nullif(F.regexp_extract(name, COPY_PATTERN, 1), F.lit(""))
    return F.coalesce(tag, copy)


def archive_listing(files: DataFrame) -> DataFrame:
    """One row per landed file with its batch id and which selectors pick it.

    Ids are taken from the file name only, so dots in folder names never count.
    ``in_all`` is the ``*.zip`` selector, ``in_old`` the ``*(*).zip`` one.
    """
    name = file_name()
    listing = files.select("path", name.alias("file_name"))
    bid = batch_id(F.col("file_name"))
    return listing.select(
        "path", "file_name",
        bid.alias("batch_id"),
        F.coalesce(bid.rlike(r"^[0-9]+$"), F.lit(False)).alias("is_backfill"),
        F.col("file_name").endswith(".zip").alias("in_all"),
        F.col("file_name").rlike(r"\(.*\)\.zip$").alias("in_old"),
    )


def select_archives(listing: DataFrame, selector: str = "*") -> DataFrame:
    """Apply an archive selector: ``old``, ``all``, or a tag (``*`` matches any tag)."""
    if selector == "old":
        return listing.where(F.col("in_old"))
    if selector == "all":
        return listing.where(F.col("in_all"))
    if selector == "*":
        return listing.where(F.col("file_name").rlike(r"\.[^/]*\.zip$"))
    return listing.where(F.col("file_name").endswith(f".{selector}.zip"))


def scan_archives(spark: SparkSession, folder: str, selector: str = "*",
                  reader_options: dict[str, str] | None = None) -> DataFrame:
    """Landed archives of ``folder`` picked by ``selector``, with content and batch id.

    ``old`` picks numbered copies ``*(*).zip``, ``all`` every ``*.zip``, any
    other value ``x`` the files ``*.x.zip`` (``*`` every tagged file).
    """
    files = read_landed_files(spark, folder, reader_options=reader_options)
    picked = select_archives(archive_listing(files.select("path")), selector).select("path", "batch_id")
    return files.join(picked, "path")


def loadable(listing: DataFrame) -> DataFrame:
    """Archives a load considers: ``*.zip`` files with a batch id."""
    return listing.where(F.col("in_all") & F.col("batch_id").isNotNull())


def distinct_archives(listing: DataFrame) -> DataFrame:
    """One archive per batch id: the first path in binary order, and how many share it."""
    return (
        loadable(listing).groupBy("batch_id")
        .agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies"),
             F.first("is_backfill").alias("is_backfill"))
    )


def content_drift(files: DataFrame) -> DataFrame:
    """Batch ids whose archives differ in content although a load reads only the first.

    Contents are compared by SHA-256 digest in the JVM; the bytes never leave
    the scan. ``paths`` lists the copies in binary order (a handful per id).
    """
    listing = loadable(archive_listing(files.select("path")))
    digests = files.select("path", F.sha2("content", 256).alias("_digest"))
    return (
        listing.join(digests, "path")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("_digest").alias("contents"),
             F.array_sort(F.collect_list("path")).alias("paths"))
        .where(F.col("contents") > 1)
    )


CHUNK_BYTES = 1 << 20


def _chunks(archive: zipfile.ZipFile, member: str) -> Iterator[bytes]:
    with archive.open(member) as unpacked:
        yield from iter(lambda: unpacked.read(CHUNK_BYTES), b"")


def _read_member(content: bytes | BinaryIO | None, member: str) -> tuple[str, Iterator[bytes] | None]:
    """Whether the member can be read to its end, and its text in chunks.

    It is unpacked twice, once to find damage and once for its records, so that it is never held whole.
    """
    if content is None:
        return UNREADABLE, None
    try:
        archive = zipfile.ZipFile(io.BytesIO(content) if isinstance(content, bytes) else content)
        if member not in archive.namelist():
            return MISSING_MEMBER, None
        for _ in _chunks(archive, member):
            pass
        return READ, _chunks(archive, member)
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError):
        # RuntimeError: an encrypted member, or a compression method that isn't supported.
        return UNREADABLE, None


class _Joined(io.RawIOBase):
    """Buffers that are read one after another as one file."""

    def __init__(self, buffers: Iterable[bytes | pa.Buffer]):
        self.buffers, self.rest = iter(buffers), memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, target: memoryview) -> int:
        while not self.rest:
            if (following := next(self.buffers, None)) is None:
                return 0
            self.rest = memoryview(following).cast("B")  # Arrow's buffers show signed bytes
        size = min(len(target), len(self.rest))
        target[:size] = self.rest[:size]
        self.rest = self.rest[size:]
        return size


_LONE_CR = re.compile("\r(?!\n)")
_STAND_IN = "\ue000"


def csv_records(data: bytes | Iterable[bytes | pa.Buffer], sep: str = ";") -> tuple[list[str], Iterator[list[str]]]:
    """Header and data records of ``;``-separated UTF-8 text, given whole or in pieces.

    A leading byte-order mark is dropped; LF and CRLF both end lines, a CR
    alone belongs to its field; ``"`` quotes a field (doubled inside) that may
    hold separators or line breaks. Fields may be of any length. Empty lines
    are not records. The text is decoded as its records are read, never whole.
    """
    csv.field_size_limit(2**31 - 1)
    joined = io.BufferedReader(_Joined([data] if isinstance(data, bytes) else data))
    if joined.peek(3)[:3] == codecs.BOM_UTF8:
        joined.read(3)
    replaced = False

    def lines() -> Iterator[str]:
        # The reader would end a record at a lone CR, so two other characters stand in for it.
        nonlocal replaced
        for line in io.TextIOWrapper(joined, "utf-8", errors="replace", newline="\n"):
            if _LONE_CR.search(line) or _STAND_IN in line:
                replaced = True
                line = _LONE_CR.sub(f"{_STAND_IN}r", line.replace(_STAND_IN, f"{_STAND_IN}s"))
            yield line

    def records() -> Iterator[list[str]]:
        for record in csv.reader(lines(), delimiter=sep, quotechar='"', doublequote=True):
            yield ([f.replace(f"{_STAND_IN}r", "\r").replace(f"{_STAND_IN}s", _STAND_IN) for f in record] if replaced
                   else record)

    found = records()
    header = next(found, None) or []
    return header, filter(None, found)


def _unpack_rows(path: str, bid: str, content: bytes | BinaryIO | None, member: str) -> Iterator[tuple]:
    status, data = _read_member(content, member)
    empty_fields = (None,) * len(TEXT_FIELDS)
    yield (path, bid, 0, status, *empty_fields, [])
    if data is None:
        return
    header, records = csv_records(data)
    names = [h.lower() for h in header]
    positions = [names.index(src) if src in names else None for src in DISTRICT_FIELDS]
    extra = [n for n in names if n not in DISTRICT_FIELDS]
    for number, record in enumerate(records, start=1):
        fields = tuple(record[p] if p is not None and p < len(record) else None for p in positions)
        yield (path, bid, number, READ, *fields, extra)


# Fields gathered, from one file or several, before an output batch is built: a few MB of text.
OUTPUT_FIELDS = 100_000


def row_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows in batches whose size does not depend on how large the files are that they come from."""
    while chunk := list(islice(rows, max(1, OUTPUT_FIELDS // len(schema)))):
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)],
                                         schema=schema)


_UNPACKED_ARROW = pa.schema([("path", pa.string()), ("batch_id", pa.string()), ("record_no", pa.int64()), ("status", pa.string()),
                             *[(f, pa.string()) for f in TEXT_FIELDS], ("extra_columns", pa.list_(pa.string()))])


def _as_file(pieces: Iterator[pa.Buffer | None]) -> BinaryIO | None:
    """An archive's content as a file, on disk if it is large; None if it has none."""
    first = next(pieces)
    if first is None:
        return None
    content = tempfile.SpooledTemporaryFile(max_size=8 * CHUNK_BYTES)
    for piece in chain([first], pieces):
        content.write(piece)
    return content


def _unpack_batches(member: str):
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for path, bid, pieces in joined_pieces(batches) for row in _unpack_rows(path, bid, _as_file(pieces), member))
        return row_batches(rows, _UNPACKED_ARROW)

    return unpack


def unpack_archives(archives: DataFrame, member: str = DISTRICT_MEMBER) -> DataFrame:
    """Open each archive once and emit its status row and its member's records.

    Input: ``path``, ``batch_id``, ``content`` (see ``with_content``). Output per archive: one row with
    ``record_no = 0`` and ``status`` (``read``, ``unreadable`` or
    ``missing_member``), then one row per data record (``record_no`` from 1)
    with the five fields bound by header name (case ignored; NULL when the
    header lacks the name, ``''`` when the field is empty) and the other
    header names, lower case, in ``extra_columns``. Values are not trimmed.
    """
    return in_pieces(archives.select("path", "batch_id", "content")).mapInArrow(_unpack_batches(member), UNPACKED_SCHEMA)


def with_content(files: DataFrame, targets: DataFrame) -> DataFrame:
    """The content of the ``targets`` archives (``path``, ``batch_id``), spread over the cluster.

    The file scan is spread before it meets the (small) target list, so the
    spreading decision looks at a plain scan and never runs the join early.
    """
    return spread_files(files.select("path", "content")).join(targets.select("path", "batch_id"), "path")


MOST_NAMED = 1000  # files that are named one by one in a scan's filter


def chosen_files(files: DataFrame, targets: DataFrame) -> DataFrame:
    """As ``with_content``, but contents are cut to the targets at the scan, before anything is shuffled.

    Only a load of very many archives at once, which needs most of what it scans, joins instead.
    """
    names = [row.path for row in targets.select("path").limit(MOST_NAMED + 1).collect()]
    if len(names) > MOST_NAMED:
        return with_content(files, targets)
    named = files.where(F.col("path").isin(names)).select("path", "content")
    return spread_files(named.withColumn("batch_id", batch_id(file_name())))


def member_records(unpacked: DataFrame) -> DataFrame:
    """The data records of readable archives."""
    return unpacked.where(F.col("record_no") > 0).select(
        "path", "batch_id", "record_no", *TEXT_FIELDS, "extra_columns")


def read_errors(unpacked: DataFrame) -> DataFrame:
    """Archives that could not be opened or lack the member."""
    return unpacked.where((F.col("record_no") == 0) & (F.col("status") != READ)).select(
        "path", "batch_id", F.col("status").alias("error"))
