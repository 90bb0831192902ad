"""Session settings the operators rely on.

The operators assume a UTC session time zone (day boundaries of zoned timestamps
are computed explicitly) and ANSI mode (integer overflow raises rather than wraps).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects; cluster-wide values (memory, partitions) are left to
# whoever launches the application.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Landed files travel to Python one Arrow row each; bound batches by bytes so a
    # task never holds many large archives at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
}


def build_session(app_name: str = "counterflow", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library needs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    # Spark removes a checkpoint once nothing refers to it, so that loads and streams don't fill the shared folder.
    cleaned = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
    for key, value in {**REQUIRED_CONF, **cleaned, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # A reused session keeps its old values; these SQL settings are all runtime ones.
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``; where that is unset, one in the session's warehouse.

    Jobs that must cut lineage or keep stream state write below this folder; it
    has to be on storage every executor can reach, as the warehouse is.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints").rstrip("/")
