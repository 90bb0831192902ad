"""Results that a restart finds again, so that one step can write to several tables and be repeated safely.

A job that reads a table and then appends to it can't be repeated after a stop: the second attempt reads its own rows.
So everything that a step is going to write is worked out and kept first. A restart takes what was kept and writes what
is still missing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from counterflow.session import checkpoint_root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the context."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def _locate(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    files, jvm_path = _locate(spark, path)
    return files.exists(jvm_path)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that this run made."""
    files, jvm_path = _locate(spark, path)
    files.delete(jvm_path, True)


def _read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None if there is no such file."""
    files, jvm_path = _locate(spark, path)
    if not files.exists(jvm_path):
        return None
    stream = files.open(jvm_path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that is there whole or not at all."""
    files, draft = _locate(spark, f"{path}-{uuid.uuid4().hex}")
    stream = files.create(draft)
    stream.write(text.encode())
    stream.close()
    files.rename(draft, _locate(spark, path)[1])


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one of ``schema`` before its first write."""
    if not path_exists(spark, path):
        # The limit tells the optimizer that there are no rows, so that what depends on them is not computed.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path)


class Checkpoints:
    """Keeps results for this run only; a later run works them out anew."""

    resumed = False

    def once(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        made = make()
        ensure_checkpoint_dir(made.sparkSession)
        return made.checkpoint(eager=True)


class Journal:
    """Keeps results in ``folder`` until they are cleared, for this run and for one that continues it.

    ``resumed`` tells whether any result was found from an earlier run, whose writes may be done in part.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.resumed, self.made = spark, folder.rstrip("/"), False, []

    def once(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The rows of ``make``, worked out once. They count from when their record is in place."""
        record = f"{self.folder}/{name}.json"
        kept = _read_text(self.spark, record)
        if kept:
            self.resumed = True
            kept = json.loads(kept)
            return self.spark.read.schema(StructType.fromJson(kept["layout"])).parquet(f"{self.folder}/{kept['written']}")
        made, written = make(), f"{name}-{uuid.uuid4().hex}"
        self.made += [f"{self.folder}/{written}", record]
        made.write.parquet(f"{self.folder}/{written}")
        _write_text(self.spark, record, json.dumps({"written": written, "layout": made.schema.jsonValue()}))
        return self.spark.read.schema(made.schema).parquet(f"{self.folder}/{written}")

    def clear(self) -> None:
        """Delete what this object wrote; nothing that an earlier run left."""
        for path in reversed(self.made):
            delete(self.spark, path)
        self.made = []
