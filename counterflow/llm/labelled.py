"""Bounded, repeatable samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from learning: every ``folds``-th by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == 0, F.lit(False))


def sample_rows(rows: DataFrame, id_column: str, most: int, seed: int = 3) -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of their id; all of them if there are fewer."""
    count = rows.count()
    if count <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(1 << 30)) < int(most / count * (1 << 30)))
