"""Mixing sources to target weights, with a cap on how often a source may be repeated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterflow.llm.components import stored

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096


def water_fill(sizes: Mapping, weights: Mapping, total: float, max_epochs: int) -> dict:
    """Target size of each source: shares of ``total`` by weight, clamped at ``max_epochs`` times the source's size.

    What clamped sources can't take is dealt to the others by weight, until none is above its cap.
    """
    targets, free, left = {}, [s for s in sizes if weights[s] > 0], float(total)
    while free:
        unit = left / sum(weights[s] for s in free)
        full = [s for s in free if unit * weights[s] >= max_epochs * sizes[s]]
        if not full:
            targets |= {s: unit * weights[s] for s in free}
            break
        targets |= {s: float(max_epochs * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        free = [s for s in free if s not in targets]
    return {s: targets.get(s, 0.0) for s in sizes}


def mix_sources(documents: DataFrame, weights: Sequence[float] | Mapping, max_epochs: int = 3, share: float = 1.0,
                seed: int = 17, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", carried: Sequence[str] = ()) -> DataFrame:
    """``(id, size, source_size, target, taken, copies)`` for every row of ``documents``.

    Columns named in ``carried`` come along as fields of one more column of that name.

    ``size`` counts the words of the text (null: 0). The mix holds ``share`` of all words, dealt to the sources by
    ``weights``: a mapping, or a sequence dealt to them in code point order, null last, again and again. ``copies``
    says how often the mix holds the row, ``taken`` how many words that makes. Every source is repeated whole as often
    as its target allows; for the rest, its documents stand in a random order fixed by ``seed`` and are taken
    until the target is met to within half a document. Sources of any size are cut into ranges of that order,
    so none burdens a single task. The order hangs on id and text, so rows without an id and different texts under one id
    have places of their own, and only rows equal in both can change places in a rerun. An empty table gives no rows. Weights and totals, one row a source, are worked out on the driver.
    """
    spark = documents.sparkSession
    draw = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    measured = [F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
                F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                draw.alias("draw"), F.pmod(draw, F.lit(BINS)).cast("int").alias("bin")]
    sizes = stored(documents.select(*measured))
    # Carried columns are read again rather than stored twice.
    rows = documents.select(*measured, F.struct(*carried).alias("carried")) if carried else sizes
    # The range of the draw that a row falls in comes first in the order, then the draw itself.
    bins = stored(sizes.groupBy("source", "bin").agg(F.sum("size").alias("words")))
    totals = {row.source: row.words for row in bins.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    ordered = sorted(totals, key=lambda s: (s is None, s or ""))
    dealt = weights if isinstance(weights, Mapping) else dict(zip(ordered, cycle(weights)))
    targets = water_fill(totals, {s: dealt.get(s, 0.0) for s in ordered}, share * sum(totals.values()), max_epochs)
    plan = []
    for source in ordered:
        size, target = totals[source], targets[source]
        whole = min(int(target // size), max_epochs) if size else 0
        plan.append((source, size, target, whole, target - whole * size if whole < max_epochs else 0.0))
    planned = spark.createDataFrame(plan, "of string, source_size long, target double, whole int, extra double")
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    rooms = (bins.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
             .join(planned, F.col("source").eqNullSafe(F.col("of")))
             .select("of", F.col("bin").alias("of_bin"), "source_size", "target", "whole",
                     (F.col("extra") - F.col("before")).alias("room")))
    within = Window.partitionBy("source", "bin").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("middle", F.sum("size").over(within) - F.col("size") / 2)
    joined = placed.join(rooms, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("of_bin")))
    copies = F.col("whole") + F.when(F.col("middle") < F.col("room"), 1).otherwise(0)
    return joined.select(F.col("id").alias(id_column), "size", "source_size", "target",
                         (F.col("size") * copies).alias("taken"), copies.alias("copies"),
                         *(["carried"] if carried else []))
