"""Approximate nearest neighbours by inner product: collision counting over single projections.

Vectors are lifted onto a sphere, where the largest inner product is the smallest distance. Every projection keeps the
vectors in a sorted array. A query opens a window around its own projection in each array and counts how often each
vector falls into one; wider windows stand for coarser hashing, so no array is built twice. Vectors with enough
collisions are checked exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterflow.llm.embedding_dedup import usable


class CollisionIndex:
    """Sorted projections of a block of vectors, lifted by ``longest``, the greatest norm in the whole table."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, projections: int = 24, width: float = 1.0,
                 growth: float = 1.2, slack: float = 1.0, seed: int = 11):
        self.ids, self.vectors, self.lift = ids, vectors, longest
        self.width, self.growth, self.slack = width, growth, slack
        lifted = vectors / longest
        self.coarse = lifted.astype(np.float32)
        rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", lifted, lifted)))
        self.lines = np.random.default_rng(seed).normal(size=(projections, vectors.shape[1] + 1))
        values = np.column_stack([lifted, rest]) @ self.lines.T
        self.order = np.argsort(values, axis=0).T.astype(np.int32)
        self.sorted = np.take_along_axis(values.T, self.order.astype(np.int64), axis=1)

    def threshold(self) -> float:
        """Collisions that a vector at distance r has, nearly always, with windows of ``width`` times r on each side."""
        chance = math.erf(self.width / math.sqrt(2))
        count = len(self.lines)
        return count * chance - self.slack * math.sqrt(count * chance * (1 - chance))

    def search(self, queries: np.ndarray, most: int, skip: np.ndarray) -> list[np.ndarray]:
        """Positions of the nearest found for each query, but not its own id in ``skip``; the caller ranks them.

        All windows widen together. A query is done when the last of its ``most`` nearest is nearer than their radius.
        Candidates are compared in single precision, with room for its error, so a few more than ``most`` can be left.
        """
        units = queries / np.sqrt(np.einsum("ij,ij->i", queries, queries))[:, None]
        asked = units.astype(np.float32)
        centre = units @ self.lines[:, :-1].T
        low = np.column_stack([np.searchsorted(line, c) for line, c in zip(self.sorted, centre.T)])
        high, counts = low.copy(), np.zeros((len(queries), len(self.ids)), np.int16)
        found, scores = [np.zeros(0, np.int64)] * len(queries), [np.zeros(0, np.float32)] * len(queries)
        for i, own in enumerate(skip):
            counts[i, self.ids == own] = np.iinfo(np.int16).min  # never collides often enough
        waiting, radius, least = np.arange(len(queries)), 0.9, self.threshold()
        while len(waiting):
            reach, still = self.width * radius, []
            start = np.column_stack([np.searchsorted(l, c - reach, "left") for l, c in zip(self.sorted, centre[waiting].T)])
            end = np.column_stack([np.searchsorted(l, c + reach, "right") for l, c in zip(self.sorted, centre[waiting].T)])
            for i, starts, ends in zip(waiting.tolist(), start, end):
                fresh = [part for line, s, l, h, e in zip(self.order, starts, low[i], high[i], ends) for part in (line[s:l], line[h:e])]
                before = counts[i] >= least
                counts[i] += np.bincount(np.concatenate(fresh), minlength=len(self.ids)).astype(np.int16)
                new = np.flatnonzero((counts[i] >= least) & ~before)
                found[i] = np.concatenate([found[i], new])
                scores[i] = np.concatenate([scores[i], self.coarse[new] @ asked[i]])
                low[i], high[i] = starts, ends
                if len(scores[i]) >= most:
                    last = np.partition(scores[i], len(scores[i]) - most)[len(scores[i]) - most]
                    if 2 - 2 * last <= radius ** 2:
                        continue
                if (ends - starts < len(self.ids)).any():
                    still.append(i)
            waiting, radius = np.array(still, int), radius * self.growth
        for i, score in enumerate(scores):
            if len(score) > most:
                last = np.partition(score, len(score) - most)[len(score) - most]
                found[i] = found[i][score >= last - 1e-5]
        return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, most: int = 20, block_rows: int = 16_384,
                    query_rows: int = 2048, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: for each query its ``most`` nearest found in ``vectors``, nearest first.

    ``score`` is the inner product in double precision; ties go to the smaller id. A query never finds its own id. Vectors
    that are null, zero, of another length, or hold null or non-finite components take no part; neither do such
    queries. Vectors and queries meet in blocks of bounded size; each block's finds are merged afterwards.
    """
    id_type = vectors.schema[id_column].dataType.simpleString()
    held = vectors.where(usable(vector_column)).select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    asked = queries.where(usable(vector_column)).select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, longest = held.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    blocks = max(1, math.ceil(count / block_rows))
    parts = max(1, math.ceil(asked.count() / query_rows))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = held.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                       numbers(parts).alias("part"))
    asked = asked.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"),
                         numbers(blocks).alias("block"))

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        for length, same in block.groupby(block["vector"].str.len()):
            index = CollisionIndex(same["id"].to_numpy(), np.array(same["vector"].tolist(), np.float64), longest)
            alike = wanted[wanted["vector"].str.len() == length]
            if alike.empty:
                continue
            asked = np.array(alike["vector"].tolist(), np.float64)
            for query_id, query, near in zip(alike["id"], asked, index.search(asked, most, alike["id"].to_numpy())):
                # Summed row by row, so that equal vectors get equal scores.
                scores = (index.vectors[near] * query).sum(axis=1)
                best = np.lexsort((index.ids[near], -scores))[:most]
                found += zip([query_id] * len(best), index.ids[near[best]], scores[best])
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    near = held.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(
        search, f"query_id {id_type}, id {id_type}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
