"""The corpus pipeline over small tables with nulls, repeated rows and an extra column."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_documents_columns(spark, odd_dir, tokenizer_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.union(docs.limit(20)).withColumn("id", F.lit("clash"))
    before = docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, odd_dir).cache()
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
            assert stage(spark, docs.limit(0), odd_dir).count() == 0
        if number < 2:
            assert 0.7 * before < result.count() < before
        docs = result
    assert docs.select("doc_id").distinct().count() > 0.5 * before
    assert docs.columns == ["doc_id", "n_tokens", "ids", "text_sha256"]


def test_documents_without_an_id_stay_until_the_mix(spark):
    rows = [(1, "a " * 80, 160, "s"), (None, "b " * 80, 160, "s"), (None, "short", 5, "s")]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, source string")
    found = corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()
    assert len(found) == 3 and {tuple(r) for r in found if r.doc_id is None} == set(rows[1:])


def test_texts_that_share_an_id_or_have_none_are_documents_of_their_own(spark):
    words = [f"{a}{b}" for a in "bcdfghklmnprst" for b in "aeiou"]
    shared = " ".join(words[:45])  # made up, 134 bytes
    texts = [(1, " ".join(words)), (1, f"{' '.join(reversed(words))} {shared}"), (2, f"{' '.join(words[1::2] + words[::2])} {shared}"),
             (None, " ".join(words[2::3] + words[1::3])), (None, " ".join(words[::4]))]
    docs = spark.createDataFrame([(i, text, len(text), "s", 7) for i, text in texts],
                                 "doc_id long, text string, n_chars long, source string, size int")
    key = lambda r: (str(r.doc_id), r.text)
    assert sorted(corpus_pipeline.drop_near_duplicates(spark, docs.union(docs), "").collect(), key=key) == sorted(docs.collect(), key=key)
    cut = corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in cut) == ["1", "1", "2", "None", "None"] and {r.size for r in cut} == {7}
    # Three texts hold the passage; which of the two under id 1 comes first is left open.
    assert sum(shared in r.text for r in cut) == 1
    mixed = [corpus_pipeline.mix_by_source(spark, rows, "").collect() for rows in (docs, docs.repartition(4))]
    assert sorted(mixed[0], key=key) == sorted(mixed[1], key=key) and set(mixed[0]) <= set(docs.collect())
    assert len(mixed[0]) == len(texts)


def test_run(spark, small_dir, tokenizer_path):
    assert corpus_pipeline.run(spark, small_dir).where("n_tokens = size(ids)").count() > 0
