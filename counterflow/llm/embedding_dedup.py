"""Near-duplicate vectors: cross-polytope hashing after fast Hadamard rotations, with probes and exact checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from counterflow.llm.components import components, stored

# Ranks of the two hashes' candidates that are looked up: the best of both, then near misses.
PROBES = ((0, 0), (0, 1), (1, 0), (1, 1), (0, 2), (2, 0))


def usable(column: str):
    """Whether the vector has a direction: not null or zero, and every component finite."""
    return F.coalesce(F.exists(column, lambda x: x != 0)
                      & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, whose length is a power of two."""
    step = 1
    while step < rows.shape[1]:
        halves = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2)
        rows = rows.reshape(len(rows), -1)
        step *= 2
    return rows


def polytope_codes(vectors: np.ndarray, tables: int, seed: int = 7) -> np.ndarray:
    """Bucket codes ``[row, table, probe]``; the first probe is the vector's own bucket.

    Each table has two hashes. A hash flips signs at random and applies the Hadamard transform, three times over,
    and takes the closest corner of the cross-polytope: the largest component and its sign. Probes take the next ones.
    """
    size = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 2, 3, size))
    codes = np.empty((len(vectors), tables, len(PROBES)), np.int64)
    for table in range(tables):
        corners = []
        for flips in signs[table]:
            rotated = padded
            for flip in flips:
                rotated = hadamard(rotated * flip) / np.sqrt(size)
            best = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, :3]
            best = best if size > 2 else np.pad(best, ((0, 0), (0, 1)), mode="edge")
            corners.append(2 * best + (np.take_along_axis(rotated, best, axis=1) < 0))
        for probe, (first, second) in enumerate(PROBES):
            codes[:, table, probe] = (table * 2 * size + corners[0][:, first]) * 2 * size + corners[1][:, second]
    return codes


def _buckets(tables: int):
    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            # Vectors of different lengths never link; each length is hashed alone.
            for length, part in frame.groupby(frame["vector"].str.len()):
                codes = polytope_codes(np.array(part["vector"].tolist(), np.float64), tables)
                per_row = codes[0].size
                yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), per_row),
                                    "label": np.repeat(part["label"].to_numpy(), per_row), "length": length,
                                    "code": codes.reshape(-1), "own": np.tile(np.arange(per_row) % len(PROBES) == 0, len(part))})
    return each


@F.pandas_udf(DoubleType())
def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    """Cosine of vector pairs of equal length, in double precision."""
    def one(x, y):
        x, y = np.asarray(x, np.float64), np.asarray(y, np.float64)
        x, y = x / np.abs(x).max(), y / np.abs(y).max()
        return float(x @ y / np.sqrt((x @ x) * (y @ y)))
    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype="float64")


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98, tables: int = 10, id_column: str = "vec_id",
                 vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``vectors``.

    Two vectors link if their labels are equal and not null and their cosine is at least ``min_cosine``. ``n_links``
    counts the others linked directly, ``component_id`` is the smallest id reachable, ``kept`` marks that one. A vector
    that is null, zero or holds null or non-finite components links with nothing. Equal vectors are joined first and
    searched once. More ``tables`` find more of the links; none is reported that the exact cosine doesn't confirm.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"),
                          F.col(label_column).alias("label"))
    valid = rows.where(F.col("label").isNotNull() & usable("vector"))
    distinct = stored(valid.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    id_type = rows.schema["id"].dataType.simpleString()
    label_type = rows.schema["label"].dataType.simpleString()
    listed = distinct.select("id", "label", "vector").mapInPandas(
        _buckets(tables), f"id {id_type}, label {label_type}, length int, code long, own boolean")
    asked, held = listed.alias("x"), listed.where("own").alias("y")
    met = asked.join(held, [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("label", "length", "code")]).where("x.id != y.id")
    pairs = met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    left = distinct.select(F.col("id").alias("a"), F.col("vector").alias("va"), F.col("copies").alias("na"))
    right = distinct.select(F.col("id").alias("b"), F.col("vector").alias("vb"), F.col("copies").alias("nb"))
    links = stored(pairs.join(left, "a").join(right, "b").where(cosine("va", "vb") >= min_cosine)
                   .select("a", "b", "na", "nb"))
    counts = (links.select(F.col("a").alias("id"), F.col("nb").alias("n"))
              .union(links.select("b", "na")).groupBy("id").agg(F.sum("n").alias("others")))
    grouped = components(links.select("a", "b"))
    classes = (distinct.join(counts, "id", "left").join(grouped, distinct["id"] == grouped["node"], "left")
               .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    linked = valid.join(classes, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~(F.col("label").isNotNull() & usable("vector"))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_column), "n_links", "component_id",
                                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
