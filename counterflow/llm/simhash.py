"""Near-duplicate texts by SimHash fingerprints, found through deletion variants of fingerprint segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterflow.llm.components import components, stored

BITS = 64
HOT_PARTS = 1000  # a fingerprint that more than one in so many rows share is joined in several parts


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The text's 64-bit SimHash, as a signed integer.

    Words are runs of characters other than space and U+0009 to U+000D, with A-Z in lower case. A bit is set if it is
    set in over half of the hashes of all word shingles, repeats included. A text shorter than a shingle is one
    shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()  # bytes know just these letters and this white space
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(shingle, seed) for shingle in map(b" ".join, zip(*shifted))),
                         np.uint64, len(shifted[-1]))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 8192):
        part = np.unpackbits(hashes[start:start + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += part.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(id, text_hash, fingerprint long)`` for every row; a null text has no words. ``text_hash`` is Spark's ``xxhash64``."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                                             names=["id", "text_hash", "fingerprint"])

    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                            F.col(text_column).alias("text"))
    return rows.mapInArrow(each, f"id {rows.schema['id'].dataType.simpleString()}, text_hash long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def close_pairs(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose fingerprints, each listed once in ``distinct (id, fingerprint)``, are close.

    With ``max_distance // 2 + 1`` segments, two close fingerprints differ by at most one bit in one of them. So each
    fingerprint is listed under every segment with one of its bits left out, 64 variants in all, and close ones meet
    under the variant that leaves out the bit they differ in. Each fingerprint has a bounded number of close
    ones, since each is listed once.
    """
    count = max_distance // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    segments = [(low, ((1 << high) - 1) ^ ((1 << low) - 1)) for low, high in zip(edges, edges[1:])]
    variants = F.array(*[
        F.struct(F.lit(bit).cast("byte").alias("bit"),
                 F.col("fingerprint").bitwiseAND(F.lit(_signed(mask & ~(1 << bit)))).alias("rest"))
        for (low, mask), high in zip(segments, edges[1:]) for bit in range(low, high)])
    listed = distinct.select("id", "fingerprint", F.explode(variants).alias("v")).select(
        "id", "fingerprint", "v.bit", "v.rest")
    a, b = listed.alias("a"), listed.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    # Fingerprints with an equal segment meet under each of its variants; one of them is enough.
    once = F.lit(False)
    for (low, mask), high in zip(segments, edges[1:]):
        once = once | (F.col("a.bit").between(low, high - 1)
                       & ((F.col("a.bit") == low) | (differ.bitwiseAND(F.lit(_signed(mask))) != 0)))
    close = (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(differ) <= max_distance) & once
    return a.join(b, (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest")) & close).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def simhash_groups(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``(id, fingerprint string, component_id, text_hash)`` for every row of ``documents``.

    Fingerprints link at ``max_distance`` or fewer differing bits, equal ones always; ``component_id`` is the smallest
    id reachable over links, the row's own included. Texts without words share fingerprint zero. Copies are
    joined by their fingerprint before pairs are looked for. Other columns are ignored. ``text_hash`` tells texts under one
    id apart.
    """
    marked = stored(fingerprints(documents, shingle_words, id_column, text_column))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    grouped = components(close_pairs(distinct, max_distance))
    shares = F.greatest(F.lit(1), F.ceil(F.col("copies") * HOT_PARTS / F.lit(max(marked.count(), 1)))).cast("int")
    of_class = distinct.join(grouped, distinct["id"] == grouped["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"),
        F.explode(F.sequence(F.lit(0), shares - 1)).alias("part"))
    # At most HOT_PARTS fingerprints can have more than one part, so this list is short.
    hot = F.broadcast(distinct.where(shares > 1).select(F.col("fingerprint").alias("hot"), shares.alias("parts")))
    dealt = marked.join(hot, F.col("fingerprint") == F.col("hot"), "left").withColumn(
        "part", F.pmod(F.xxhash64("id", "text_hash"), F.coalesce("parts", F.lit(1))).cast("int"))
    return dealt.join(of_class, ["fingerprint", "part"]).select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id", "text_hash")
