"""Training-data jobs over the stored tables: each takes a session and the tables' folder and returns a DataFrame.

Tokenizer and vocabulary files are read from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterflow.llm import (bpe, embedding_dedup, filter_audit, language_id, licenses, mixing, nearest, simhash,
                             source_audit, suffix_dedup, token_counts, toxicity, url_rules)
from counterflow.sources.tables import read_table

URL_RULES = [url_rules.UrlRule("block", "net", "/"), url_rules.UrlRule("allow", "example.net", "/en/"),
             url_rules.UrlRule("block", "example.com", "/de/"), url_rules.UrlRule("allow", "org", "/fr/")]
SOURCE_WEIGHTS = [5, 2, 1]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 1,024 tokens."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more, and the one that each group keeps."""
    return embedding_dedup.near_vectors(read_table(spark, tables_dir, "embeddings"), min_cosine=0.98)


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix of weighted sources that repeats none more than three times."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, max_epochs=3)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    model = language_id.learn_languages(documents, language_id.vocabulary_pieces(vocabulary("piece_bpe_32k.model")))
    return language_id.identify_languages(documents, model)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that came earlier, as counts and a digest."""
    documents = read_table(spark, tables_dir, "documents")
    return suffix_dedup.remove_repeats(documents, length=100).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    return toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, read_table(spark, tables_dir, "labels")))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), most=20)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles differ by up to three bits."""
    return simhash.simhash_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or states, and where it names them."""
    return licenses.summarise_licences(licenses.scan_licences(read_table(spark, tables_dir, "documents")))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return source_audit.source_divergence(read_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from every source, in each of their 120 orders."""
    counts = filter_audit.failure_counts(read_table(spark, tables_dir, "documents"), filter_audit.text_failures(F.col("text")),
                                         copies="E", labels=read_table(spark, tables_dir, "labels"))
    return filter_audit.filter_orders(counts, "ABCDE")
