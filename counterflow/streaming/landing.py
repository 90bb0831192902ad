"""Streams of landed files.

Spark's ``binaryFile`` source lists a landing folder and hands out new files in
order of modification time, remembering what it has handed out in the stream's
checkpoint; the sinks below therefore see every file once, in arrival order,
also across restarts. There is deliberately no watermark: historical copies
may land at any time and must still be loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterflow.schemas import LANDED_FILE_SCHEMA
from counterflow.sources.tables import is_folder, landed_file_columns

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landed_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1,
                       glob: str | None = None, reader_options: dict[str, str] | None = None,
                       max_file_age: str = "36500d") -> DataFrame:
    """A stream of ``(path, modified_at, size_bytes, content)`` for files landing in ``folder``.

    ``reader_options`` are passed to the source (and through it to the file
    system client), e.g. credentials or a file system implementation. The file
    source skips files whose modification time lies more than ``max_file_age``
    before the newest file it has seen (seven days by default in Spark); a
    historical copy landing with its old time kept must still be loaded, so the
    limit is set far out.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", max_file_age)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    for key, value in (reader_options or {}).items():
        reader = reader.option(key, value)
    return landed_file_columns(reader.load(folder))


def landed_table_stream(spark: SparkSession, folder: str, files: str = "*.parquet",
                        max_file_age: str = "36500d") -> DataFrame:
    """The same stream from Parquet files that hold landed files as rows: those in ``folder`` named like ``files``.

    ``files`` can also name a table in ``folder`` that is itself a folder of part files; all of them are streamed then.
    All rows of a Parquet file come in one micro-batch; the sinks take them in order of arrival.
    """
    if is_folder(spark, table := f"{folder.rstrip('/')}/{files}"):
        folder, files = table, "*"
    return (spark.readStream.schema(LANDED_FILE_SCHEMA).option("pathGlobFilter", files)
            .option("maxFileAge", max_file_age).parquet(folder))
