"""Run one job and write its result: ``python -m counterflow.plans JOB TABLES_DIR OUTPUT``.

Meant for ``spark-submit``: the job reads the stored tables below TABLES_DIR
and its result is written to OUTPUT as Parquet, replacing what was there.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from counterflow.plans import diagnostics, forecast, incidence, ingest, views
from counterflow.session import build_session

JOB_MODULES = [incidence, diagnostics, forecast, ingest, views]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name: the public functions of the job modules taking (spark, tables_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name in getattr(module, "__all__", dir(module)):
            job = getattr(module, name)
            if (callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__
                    and list(getattr(job, "__annotations__", {}))[:2] == ["spark", "tables_dir"]):
                found[name] = job
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m counterflow.plans", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session(f"counterflow-{args.job}")
    jobs()[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
