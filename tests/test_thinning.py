"""Thinned readings give the same daily figures, and loads don't bring back what was left out."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest

from counterflow.operators.retention import needed_readings
from counterflow.plans import incidence
from counterflow.plans.loading import load_district_archives, removed_readings, write_thinned
from counterflow.schemas import LANDED_FILE_SCHEMA
from tests.test_nothing_lost import HEADER


def as_rows(frame) -> list:
    return sorted(map(str, frame.collect()))


def hourly_archive(day: int) -> bytes:
    """A made-up archive: one district's counter, read every hour of a day in March 2022."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as out:
        out.writestr("Bezirke.csv", HEADER + "".join(
            f"Ort;{100 * day + hour};1,5;7;2022-03-{day:02d}T{hour:02d}:00:00\n" for hour in range(24)))
    return data.getvalue()


@pytest.mark.parametrize("by_day", [False, True])
def test_loads_go_on_with_a_thinned_table(spark, scratch_dir, by_day):
    def files(*days):
        return spark.createDataFrame([(f"in/data.day-{d}.zip", datetime(2022, 4, d), 1, bytearray(hourly_archive(d))) for d in days],
                                     LANDED_FILE_SCHEMA)

    def load(table, *days):
        return load_district_archives(spark, files(*days), f"{scratch_dir}/{table}", f"{scratch_dir}/rejected", f"{scratch_dir}/{table}_audit")

    assert load("full", 1, 2).appended == 48
    write_thinned(spark, f"{scratch_dir}/full", f"{scratch_dir}/thin", partition_by_day=by_day)
    kept = spark.read.parquet(f"{scratch_dir}/thin").count()
    assert kept < 10
    assert load("thin", 1, 2, 3).appended == 24
    # Thinned once more, the new table still knows what the first one had left out.
    write_thinned(spark, f"{scratch_dir}/thin", f"{scratch_dir}/thinner", partition_by_day=by_day)
    assert spark.read.parquet(removed_readings(f"{scratch_dir}/thinner")).count() + spark.read.parquet(f"{scratch_dir}/thinner").count() == 72
    assert load("thinner", 1, 2, 3).appended == 0
