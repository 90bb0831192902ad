"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterflow.plans.loading import ensure_checkpoint_dir


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the session's shared checkpoint folder, so that lost executors lose none of them."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)`` but the smallest of each component.

    ``component`` is the smallest node reachable. Each turn hangs every node's larger neighbours, then its smaller
    ones, on the smallest neighbour; groups fold into stars in a logarithmic number of turns. Minima are combined
    before rows are shuffled and joins can be split, so a node with very many links burdens no single task.
    """
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                   .distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return stars
        before = state
        both = stars.union(stars.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low"))
        larger = (both.join(lowest, "node").where("component > node")
                  .select(F.col("component").alias("node"), F.least("node", "low").alias("component")).distinct())
        lowest = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = (larger.join(lowest, "node").where("component != low")
                   .select(F.col("component").alias("node"), F.col("low").alias("component")))
        stars = stored(smaller.union(lowest).distinct())
