"""What each filter of a chain removes, for every order of the filters, from one pass over the documents.

The order of filters decides which of them removes a document that fails several. So documents are counted once by the
set of filters that they fail, and every order is worked out from these few counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterflow.llm.components import stored

WORD_BREAKS = r"[\x20\x09-\x0D]+"
HOT_PARTS = 1000  # a text that more than one in so many documents share is dealt to several tasks


def text_failures(text: Column, min_words: int = 50, min_distinct: int = 65, max_capitals: int = 5,
                  forbidden: str = r"[#$%&*|]") -> dict[str, Column]:
    """Conditions under which a text fails: too few words; too small a percentage of distinct words; too large a
    percentage of characters A-Z; a forbidden character."""
    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    return {"A": F.size(words) < min_words,
            "B": 100 * F.size(F.array_distinct(words)).cast("long") < min_distinct * F.size(words).cast("long"),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > max_capitals * F.length(text).cast("long"),
            "D": text.rlike(forbidden)}


def repeated_texts(rows: DataFrame) -> DataFrame:
    """The rows ``(id, digest, source, text)`` whose text a row with a smaller id has too, without the text.

    A semi-join on digest and exact text, with the smallest id of each text standing for all others. A text that very
    many rows share is joined in several parts, so no task gets all of its copies.
    """
    sizes = rows.groupBy("digest").agg(F.count("*").alias("n"))
    total = rows.count()
    # At most HOT_PARTS digests can have more than a HOT_PARTS-th of all rows, so this list is short.
    hot = F.broadcast(stored(sizes.where(F.col("n") * HOT_PARTS > total).where("n > 1").select(
        F.col("digest").alias("hot_digest"), F.ceil(F.col("n") * HOT_PARTS / F.lit(max(total, 1))).cast("int").alias("parts"))))
    parts = F.coalesce("parts", F.lit(1))
    later = (rows.join(hot, F.col("digest") == F.col("hot_digest"), "left")
             .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")))
    first = (rows.where("id is not null").groupBy("digest", "text").agg(F.min("id").alias("id"), F.count("*").alias("n"))
             .where("n > 1").join(hot, F.col("digest") == F.col("hot_digest"), "left")
             .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))))
    one, other = later.alias("one"), first.alias("other")
    same = [F.col(f"one.{c}") == F.col(f"other.{c}") for c in ("digest", "part", "text")]
    return one.join(other, [*same, F.col("other.id") < F.col("one.id")], "left_semi").select("id", "digest", "source")


def failure_counts(documents: DataFrame, failures: Mapping[str, Column], copies: str, labels: DataFrame,
                   id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``(part, failed, docs, good, toxic)``: documents of each source by the set of filters that they fail.

    ``failures`` are conditions on a column ``text``; the filter named ``copies`` removes texts that a smaller id has too.
    ``failed`` joins the names of the failed filters. ``good`` and ``toxic`` count the documents that ``labels`` marks so.
    A null text or source reads as ``''``. A row without an id is no copy and has none. Repeated rows count each.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
                            F.coalesce(F.col(text_column), F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    named = F.concat(*[F.when(failed, name).otherwise("") for name, failed in failures.items()])
    judged = rows.select("id", "digest", "source", named.alias("failed"), F.lit(1).alias("n"))
    repeated = repeated_texts(rows).select("id", "digest", "source", F.lit(copies).alias("failed"), F.lit(0).alias("n"))
    # One row for each document: equal rows that repeat an id fail the same filters and are counted in ``n``.
    each = judged.union(repeated).groupBy("id", "digest", "source").agg(
        F.sum("n").alias("n"), F.max(F.when(F.col("n") == 1, F.col("failed"))).alias("failed"),
        F.max(F.when(F.col("n") == 0, F.lit(copies))).alias("copy"))
    marks = labels.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("marked")).agg(
        F.max(F.coalesce((F.col("quality") == 1).cast("int"), F.lit(0))).alias("good"),
        F.max(F.coalesce((F.col("toxic") == 1).cast("int"), F.lit(0))).alias("toxic"))
    return (each.join(marks, F.col("id") == F.col("marked"), "left")
            .groupBy(F.col("source").alias("part"), F.concat("failed", F.coalesce("copy", F.lit(""))).alias("failed"))
            .agg(F.sum("n").alias("docs"), F.coalesce(F.sum(F.col("n") * F.col("good")), F.lit(0)).alias("good"),
                 F.coalesce(F.sum(F.col("n") * F.col("toxic")), F.lit(0)).alias("toxic")))


def filter_orders(counts: DataFrame, names: str) -> DataFrame:
    """The effect of every filter in every order, from ``failure_counts``; ``names`` holds a letter for each filter.

    ``(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley)``: how many
    documents are left after the step, removed by it, or would be had an earlier one not done so; how many fail this
    filter only; how many good and toxic ones it removes; and its removals summed over all orders.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(names)])
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("cells"))
    steps = (cells.select("part", "cells", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step"))
             .withColumn("name", F.substring("filter_order", F.col("step"), F.lit(1)))
             .withColumn("before", F.substring("filter_order", F.lit(1), F.col("step") - 1)))

    def total(value, condition) -> Column:
        return F.aggregate("cells", F.lit(0).cast("long"),
                           lambda sum_, cell: sum_ + F.when(condition(cell["failed"]), value(cell)).otherwise(0))

    def fails(failed: Column) -> Column:
        return F.contains(failed, F.col("name"))

    def passed(failed: Column) -> Column:
        """Whether no earlier filter of this order removed the document."""
        return F.call_function("translate", failed, F.col("before"), F.lit("")) == failed

    docs = lambda cell: cell["docs"]
    # A document that fails k filters is removed by each of them in one k-th of all orders.
    turns = lambda cell: cell["docs"] * F.element_at(
        F.array(*[F.lit(factorial(len(names)) // k) for k in range(1, len(names) + 1)]), F.length(cell["failed"]))
    removed = lambda failed: fails(failed) & passed(failed)
    return steps.select(
        "part", "filter_order", "step",
        total(docs, lambda f: passed(f) & ~fails(f)).alias("kept"), total(docs, removed).alias("removed"),
        total(docs, lambda f: fails(f) & ~passed(f)).alias("redundant"),
        total(docs, lambda f: f == F.col("name")).alias("unique_fails"),
        total(lambda cell: cell["good"], removed).alias("good_lost"),
        total(lambda cell: cell["toxic"], removed).alias("toxic_lost"), total(turns, fails).alias("shapley"))
