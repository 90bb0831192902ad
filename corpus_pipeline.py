"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

``run(spark, tables_dir)`` applies all stages to the documents; each stage's result is written to the session's shared
checkpoint folder, read again by the next and deleted once that one is written. Documents without an id pass through like
all others, and different texts under one id are treated as documents of their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterflow.llm import bpe, mixing, simhash, suffix_dedup, toxicity
from counterflow.journal import delete
from counterflow.llm.queries import SOURCE_WEIGHTS, vocabulary
from counterflow.session import checkpoint_root
from counterflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones among them, scores below 0.5."""
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates; of repeated rows, one."""
    groups = simhash.simhash_groups(docs, shingle_words=3, max_distance=3)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("gone_id"), "text_hash")
    return docs.join(gone, (docs["doc_id"] == F.col("gone_id")) & (F.xxhash64(docs["text"]) == F.col("text_hash")),
                     "left_anti").dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of 100 bytes or more that came earlier. A character parted by a cut goes.

    Documents without an id stay as they are.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = suffix_dedup.remove_repeats(docs, length=100, readable=True, carried=others)
    return cut.select("doc_id", F.col("kept").alias("text"), F.length("kept").cast("long").alias("n_chars"),
                      "carried.*").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the weighted mix of sources takes it, up to three times."""
    others = [c for c in docs.columns if c != "doc_id"]
    mix = mixing.mix_sources(docs, SOURCE_WEIGHTS, max_epochs=3, carried=others).where("copies > 0")
    return mix.select("doc_id", "carried", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "carried.*").select(
        *docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document; ``n_tokens`` of them decode to a text whose SHA-256 is ``text_sha256``."""
    encoded = bpe.encode_texts(docs, vocabulary("byte_bpe_50k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          F.sha2(F.encode("decoded", "utf-8"), 256).alias("text_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents that the stages leave, in the mix that they make."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
        if number:
            delete(spark, f"{folder}/{number - 1}")
    return docs
