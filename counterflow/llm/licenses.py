"""Licence names and notices in texts, through a positional index of their rarest words.

A phrase that matches in a given share of its words keeps at least one of its rarest ones, however these are chosen:
of ``n`` words with ``m`` to be matched, one of any ``n - m + 1``. So only that many words of each phrase are indexed,
with their places in it, those that fewest documents of the corpus hold. A file's occurrences of indexed words propose
where phrases start; each proposal is then compared word by word, and its key phrase verified.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters and digits, A-Z in lower case, and all bytes beyond ASCII make words; the rest parts them.
_WORDS = bytes(b if b > 127 or chr(b).isdigit() else b | 32 if chr(b).isalpha() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORDS).split()


@dataclass(frozen=True)
class LicencePhrase:
    """Words that show a licence: ``share`` of them must stand where they should, those of ``key`` all of them.

    ``named`` tells a licence's name from the wording of a notice.
    """

    label: str
    text: str
    key: str = ""
    share: float = 0.8
    named: bool = False


def name_of(label: str, text: str) -> LicencePhrase:
    return LicencePhrase(label, text, share=1.0, named=True)


# Names, then sentences by which files state these licences, as their stewards publish them.
NAMES = (name_of("mit", "mit license"), name_of("apache", "apache license"), name_of("gpl", "general public license"))
NOTICES = (
    LicencePhrase("apache-2.0", "licensed under the Apache License, Version 2.0", "Apache License Version 2.0"),
    LicencePhrase("gpl-2.0", "GNU General Public License, version 2", "General Public License version 2"),
    LicencePhrase("gpl-3.0", "GNU General Public License, version 3", "General Public License version 3"),
    LicencePhrase("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                  "GNU General Public License as published by the Free Software Foundation", "General Public License"),
    LicencePhrase("lgpl", "under the terms of the GNU Lesser General Public License", "Lesser General Public License"),
    LicencePhrase("agpl", "under the terms of the GNU Affero General Public License", "Affero General Public License"),
    LicencePhrase("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                  "and associated documentation files, to deal in the Software without restriction", "free of charge"),
    LicencePhrase("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted", "with or without fee"),
    LicencePhrase("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met", "source and binary forms"),
    LicencePhrase("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License"),
    LicencePhrase("unlicense", "This is free and unencumbered software released into the public domain",
                  "unencumbered software"),
    LicencePhrase("cc-by-4.0", "licensed under CC BY 4.0", "CC BY 4.0"),
    LicencePhrase("cc-by-sa-4.0", "licensed under CC BY-SA 4.0", "CC BY-SA 4.0"),
    LicencePhrase("cc-by-nc-4.0", "licensed under CC BY-NC 4.0", "CC BY-NC 4.0"),
    LicencePhrase("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License",
                  "Creative Commons Attribution 4.0"),
)


class PhraseIndex:
    """The indexed words of ``phrases`` with their places; ``documents`` says in how many texts each word stands."""

    def __init__(self, phrases: Sequence[LicencePhrase], documents: Mapping[bytes, int]):
        self.phrases = [(phrase, words_of(phrase.text)) for phrase in phrases]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.keys = []
        for number, (phrase, words) in enumerate(self.phrases):
            key = words_of(phrase.key)
            begins = [i for i in range(len(words) - len(key) + 1) if words[i:i + len(key)] == key]
            if not words or not begins:
                raise ValueError(f"the key phrase is not part of {phrase.text!r}")
            self.keys.append((begins[0], key))
            rarest = sorted(range(len(words)), key=lambda i: (documents.get(words[i], 0), words[i], i))
            for place in rarest[:len(words) - self.needed(number) + 1]:
                self.postings[words[place]].append((number, place))

    def needed(self, number: int) -> int:
        """Words of a phrase that must match."""
        phrase, words = self.phrases[number]
        return max(1, ceil(phrase.share * len(words) - 1e-9))

    def find(self, text: list[bytes]) -> list[tuple[str, int, float, bool]]:
        """``(label, first word, share of words matched, named)`` of every phrase found, by first word and label."""
        proposed = {(at - place, number) for at, word in enumerate(text) if word in self.postings
                    for number, place in self.postings[word]}
        found = []
        for start, number in proposed:
            phrase, words = self.phrases[number]
            begin, key = self.keys[number]
            # A phrase may be cut off at either end of the text.
            if start + begin < 0 or text[start + begin:start + begin + len(key)] != key:
                continue
            matched = sum(text[at] == word for at, word in enumerate(words, start) if 0 <= at < len(text))
            if matched >= self.needed(number):
                found.append((phrase.label, max(start, 0), matched / len(words), phrase.named))
        return sorted(found, key=lambda f: (f[1], f[0], f[3], f[2]))


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))


def word_documents(documents: DataFrame, phrases: Sequence[LicencePhrase], text_column: str = "text") -> dict[bytes, int]:
    """In how many texts each word of the phrases stands: one row a word comes to the driver."""
    asked = {word for phrase in phrases for word in words_of(phrase.text)}

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = dict.fromkeys(asked, 0)
        for batch in batches:
            for text in batch.column(0):
                for word in asked.intersection(words_of(text.as_py())):
                    counts[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                         names=["word", "docs"])

    counted = documents.select(text_column).mapInArrow(each, "word binary, docs long").groupBy("word").agg(
        F.sum("docs").alias("docs"))
    return {bytes(row.word): row.docs for row in counted.collect()}


def scan_licences(documents: DataFrame, phrases: Sequence[LicencePhrase] = NAMES + NOTICES, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``(id, n_words, found array<struct<label, word, share, named>>)`` for every row: the phrases in its whole text.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case, numbered from 0;
    ``word`` is the number of a phrase's first one, ``share`` how much of it matched. A null text is empty, repeated rows
    are scanned each, and other columns are ignored. How common words are decides only which are looked up, never what
    is found.
    """
    rows = _texts(documents, id_column, text_column)
    index = PhraseIndex(phrases, word_documents(documents, phrases, text_column))
    place = pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64()), ("named", pa.bool_())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                sizes.append(len(words))
                found.append([dict(zip(("label", "word", "share", "named"), f)) for f in index.find(words)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(place))],
                                             names=["id", "n_words", "found"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(each, f"id {kind}, n_words long, found array<struct<label string, word long, share double, "
                                 "named boolean>>").withColumnRenamed("id", id_column)


def summarise_licences(scanned: DataFrame) -> DataFrame:
    """One line for each row of ``scan_licences``, ``found`` replaced by figures and labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` count, place and list the names found; ``labels`` lists all
    licences and ``score`` is the largest share of a phrase that matched, 0 if none did.
    """
    names = F.filter("found", lambda f: f["named"])

    def listed(found):
        return F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")

    others = [c for c in scanned.columns if c != "found"]
    return scanned.select(
        *others, F.size(names).cast("long").alias("n_base"), F.array_min(names["word"]).alias("first_word"),
        F.array_max(names["word"]).alias("last_word"), listed(names).alias("base_labels"),
        listed(F.col("found")).alias("labels"), F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"))
