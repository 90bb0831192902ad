"""Readers for the stored tables and for folders of landed files."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterflow.schemas import LANDED_FILE_SCHEMA, PROGRESS_SCHEMA, SNAPSHOT_SCHEMA

DISTRICT_COUNTS = "district_counts"
DISTRICT_ARCHIVES = "district_archives"
PROGRESS_ROWS = "progress_rows"
PROGRESS_HISTORY = "progress_history"
TIMELINE_FILES = "timeline_files"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(jvm_path) and files.getFileStatus(jvm_path).isDirectory()


KNOWN_SCHEMAS = {DISTRICT_COUNTS: SNAPSHOT_SCHEMA, PROGRESS_ROWS: PROGRESS_SCHEMA,
                 DISTRICT_ARCHIVES: LANDED_FILE_SCHEMA, TIMELINE_FILES: LANDED_FILE_SCHEMA}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<tables_dir>/<name>.parquet``.

    The stored tables have fixed schemas, so they are read with them: no job
    is spent inferring a schema from Parquet footers, and a table whose columns
    drifted fails at the read instead of deep inside a plan.
    """
    schema = KNOWN_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def read_landed_files(spark: SparkSession, folder: str, glob: str | None = None,
                      recursive: bool = True, reader_options: dict[str, str] | None = None) -> DataFrame:
    """List a landing folder as ``(path, modified_at, size_bytes, content)``.

    ``content`` is read lazily: selecting only ``path`` and ``modified_at`` lists
    the folder without opening any file.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    for key, value in (reader_options or {}).items():
        reader = reader.option(key, value)
    return landed_file_columns(reader.load(folder))


def landed_file_columns(binary_files: DataFrame) -> DataFrame:
    """Rename Spark's ``binaryFile`` columns to the landed-file layout."""
    return binary_files.select(
        F.col("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.col("content"),
    )


def spread_files(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread landed files over the cluster before per-file Python work.

    A table of file blobs is often stored in a few large Parquet files, which
    would put all unpacking into a few tasks. The rows are hash-partitioned by
    path into ``partitions`` (default: the cluster's parallelism); an explicit
    count keeps adaptive execution from merging them back.
    """
    return files.repartition(partitions or files.sparkSession.sparkContext.defaultParallelism, "path")


PIECE_BYTES = 1024


def in_pieces(files: DataFrame) -> DataFrame:
    """Each landed file as rows of at most ``PIECE_BYTES`` of its ``content``, in order; ``piece`` counts from 0.

    Rows travel to Python by the thousand, whatever they hold. So a worker gets a few MB at a time, however large files are.
    """
    last = F.floor(F.coalesce(F.length("content"), F.lit(0)) / PIECE_BYTES).cast("int")
    numbered = files.select("*", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    part = F.col("content").substr(F.col("piece") * PIECE_BYTES + 1, F.lit(PIECE_BYTES))
    return numbered.withColumn("content", part)


def joined_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The files of ``in_pieces``: their columns before ``content``, then an iterator over the buffers of their content.

    A file without content gives a single None. Pieces left unread are skipped. Rows without ``piece`` are whole files.
    """
    def rows() -> Iterator[tuple]:
        for batch in batches:
            numbers = batch["piece"] if "piece" in batch.schema.names else repeat(pa.scalar(0))
            yield from zip(numbers, batch["content"], *batch.columns[:batch.schema.get_field_index("content")])

    seen = 0

    def file_no(row: tuple) -> int:
        nonlocal seen
        seen += row[0].as_py() == 0
        return seen

    for _, pieces in groupby(rows(), file_no):
        first = next(pieces)
        yield *(value.as_py() for value in first[2:]), (row[1].as_buffer() for row in chain([first], pieces))
