"""Token counts of whole texts without a shuffle: a broadcast table of frequent lengths, then worker caches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterflow.llm import pieces


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token counts of the tokenizer's own vocabulary entries, as pre-tokens.

    A BPE vocabulary lists the most frequent strings of its training text, so it is the table of frequent
    pre-tokens; its size is that of the vocabulary, whatever the corpus.
    """
    known = pieces.tokenizer(definition)
    model = known.model
    alphabet = pieces.byte_alphabet()
    found = {}
    for token in known.get_vocab(with_added_tokens=False):
        piece = bytes(alphabet[char] for char in token).decode("utf-8", errors="ignore")
        if pieces.in_byte_alphabet(piece) == token:  # else a part of a character, which no text holds
            found[piece] = len(model.tokenize(token))
    return found


def _counter(definition: str, frequent: tuple[tuple[str, int], ...]):
    """A function that counts a text's tokens and remembers the pre-tokens it met."""
    table, model = dict(frequent), pieces.tokenizer(definition).model
    split, cut = pieces.pre_tokens(definition), pieces.splitter(definition)
    lengths = pieces.Memo(lambda piece: table.get(piece) or len(model.tokenize(pieces.in_byte_alphabet(piece))))
    return lambda text: sum(1 if added else sum(map(lengths.__getitem__, split(part))) for added, part in cut(text))


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = 1024, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for every row of ``documents``.

    ``n_tokens`` is what the tokenizers library gives for the whole text without added special tokens. A null text
    counts as empty (0 bytes, 0 tokens); repeated rows are counted each; other columns are ignored.
    """
    spark = documents.sparkSession
    definition = pieces.read_definition(tokenizer_path)
    shared = spark.sparkContext.broadcast((definition, tuple(frequent_lengths(definition).items())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pieces.worker_state(_counter, *shared.value)
        for batch in batches:
            counts = [tokens(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                            text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
