"""Licence scans, source divergence and filter interactions against plain computations. All rows are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from counterflow.llm import filter_audit, licenses, source_audit

DOCUMENTS = "doc_id long, text string, lang string, source string, id int, term string, digest string, found string"


def frame(spark, rows):
    """Rows of id, text, language and source, with further columns whose names clash with the operators' own."""
    return spark.createDataFrame([(*row, 1, "x", "x", "x") for row in rows], DOCUMENTS)


def licence_texts():
    pick = random.Random(1)
    words = "MIT License apache GENERAL public gnu version licensed under the cc BY nc-4 0 2 3 ö free".split()
    texts = [None, "", "mit", "MIT\nLicense", "x mit-license mit license", "mitlicense", "mit ö license", "license mit",
             "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.", "mit license " * 5000,
             "# This program is free software; you can redistribute it and/or modify it\n# under the terms of the GNU General"
             " Public License as published by the Free Software Foundation", "GNU General Public License, version 3"]
    return texts + [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(300)]


def test_licence_names_equal_a_plain_search(spark):
    texts = licence_texts()
    rows = frame(spark, [(i, text, None, None) for i, text in enumerate(texts)])
    found = {r.doc_id: r for r in licenses.summarise_licences(licenses.scan_licences(rows)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(at, label) for label, name in (("mit", ["mit", "license"]), ("apache", ["apache", "license"]),
                                                 ("gpl", ["general", "public", "license"]))
                  for at in range(len(words)) if words[at:at + len(name)] == name]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")
    assert found[8].labels == "apache,apache-2.0" and found[9].labels == "cc-by-nc-4.0" and found[11].labels == "gpl"


def test_licence_notices_equal_a_search_at_every_word():
    phrases = licenses.NAMES + licenses.NOTICES
    texts = [licenses.words_of(text) for text in licence_texts()]
    for documents in ({}, Counter(word for text in texts for word in set(text))):
        index = licenses.PhraseIndex(phrases, documents)
        for text in texts[:150]:
            if len(text) > 1000:
                continue
            expected = set()
            for phrase in phrases:
                words, key = licenses.words_of(phrase.text), licenses.words_of(phrase.key)
                begin = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
                for start in range(-len(words), len(text)):
                    same = sum(0 <= start + i < len(text) and text[start + i] == word for i, word in enumerate(words))
                    if (same and same >= phrase.share * len(words) - 1e-9 and start + begin >= 0
                            and text[start + begin:start + begin + len(key)] == key):
                        expected.add((phrase.label, max(start, 0), same / len(words), phrase.named))
            assert set(index.find(text)) == expected


def test_licences_of_empty_and_repeated_rows(spark):
    rows = frame(spark, [(None, "mit license", None, None)] * 3)
    assert [r.n_base for r in licenses.summarise_licences(licenses.scan_licences(rows)).collect()] == [1, 1, 1]
    assert licenses.scan_licences(rows.limit(0)).count() == 0


def test_words_are_sorted_by_their_bytes():
    pick = random.Random(2)
    words = [bytes(pick.choices(b"ab", k=pick.choice([1, 7, 8, 9, 16, 17, 40]))) for _ in range(3000)] + [b"a" * 5000] * 3
    data = np.frombuffer(b"\0".join(words), np.uint8)
    lengths = np.array([len(w) for w in words])
    order, first = source_audit.sort_words(data, np.cumsum(lengths + 1) - lengths - 1, lengths)
    assert [words[i] for i in order] == sorted(words)
    assert first.sum() == len(set(words))


def divergence_by_hand(rows, least, most):
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
             for _, text, lang, source in rows]
    result = []
    for lang in {t[0] for t in texts}:
        docs = Counter(word for l, _, words in texts if l == lang for word in set(words))
        kept = sorted(word for word, n in docs.items() if n >= least)
        counts = defaultdict(Counter)
        for l, source, words in texts:
            if l == lang:
                counts[source].update(w for w in words if docs[w] >= least)

        def rates(count):
            total = sum(count.values()) + 5 * len(kept)
            return {w: 1 + 1_000_000_000 * (count[w] + 5) // total for w in kept}

        usual, rate = rates(sum(counts.values(), Counter())), {source: rates(count) for source, count in counts.items()}
        for source in counts:
            pairs = [(sum(abs(rate[source][w] - rate[other][w]) for w in kept), other) for other in counts if other != source]
            terms = [(rate[source][w] - usual[w], w) for w in kept if counts[source][w] and rate[source][w] > usual[w]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                result += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found, 1)
                           if part == "pair" or rank <= most]
    return sorted(result)


def test_source_divergence_equals_a_plain_count(spark):
    pick = random.Random(3)
    words = ["Haus", "haus", "HAUS", "ß", "longer-than-eight", "übergrößenträger", "a", "b1c", "x" * 30, "\0", "日本語", "zz"]
    rows = [(i, " ".join(pick.choices(words, range(1, 13), k=pick.randint(0, 40))), pick.choice(["de", "de", "en", None]),
             pick.choice(["s1", "s2", "s3", None])) for i in range(400)]
    rows += [(400, None, "fr", "s1"), (401, "", "fr", "s2"), (402, "haus " * 20_000, "de", "s9"), (403, "…", "it", None)]
    rows += [(1, "Haus", "de", "s1")] * 3
    found = source_audit.source_divergence(frame(spark, rows).repartition(5), least_documents=30, most_terms=4).collect()
    assert sorted(map(tuple, found)) == divergence_by_hand(rows, 30, 4)
    assert source_audit.source_divergence(frame(spark, rows).limit(0)).count() == 0


def test_rates_are_exact_for_very_large_counts():
    counts, total = [7 * 10**12, 0, 3], 9 * 10**14 + 1
    found = source_audit.rates(np.array(counts), np.array([total] * 3))
    assert found.tolist() == [1 + 1_000_000_000 * (c + 5) // total for c in counts]


def audit_by_hand(rows, labels):
    def fails(row):
        text = row[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": row[0] is not None and any(r[0] is not None and r[0] < row[0] and (r[1] or "") == text for r in rows)}
        return {name for name, failed in checks.items() if failed}

    judged = [(row[3] or "", fails(row), labels.get(row[0], (0, 0))) for row in rows]
    result = []
    for part in {j[0] for j in judged}:
        shapley, steps = Counter(), []
        for order in permutations("ABCDE"):
            left = [j for j in judged if j[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [j for j in left if name in j[1]]
                left = [j for j in left if name not in j[1]]
                shapley[name] += len(removed)
                steps.append(("".join(order), step, len(left), len(removed), sum(name in j[1] for j in gone),
                              sum(j[1] == {name} for j in judged if j[0] == part), sum(j[2][0] == 1 for j in removed),
                              sum(j[2][1] == 1 for j in removed)))
                gone += removed
        result += [(part, *step, shapley[step[0][step[1] - 1]]) for step in steps]
    return sorted(result)


@pytest.mark.parametrize("hot_parts", [1000, 3])
def test_filter_orders_equal_a_plain_run(spark, monkeypatch, hot_parts):
    monkeypatch.setattr(filter_audit, "HOT_PARTS", hot_parts)
    pick = random.Random(4)
    some = ["a b c", "A B c", "x|y", " ".join(f"w{i}" for i in range(60)), " ".join("ab"[i % 2] for i in range(70)), "", None,
            "\xa0", "Ä" * 30, " ".join(f"W{i}" for i in range(50)) + " #", "\n a \t b\n"]
    rows = [(i, pick.choice(some), None, pick.choice(["s1", "s2", None])) for i in range(120)]
    rows += [(i, "copied by many", None, "s1") for i in range(200, 300)]
    rows += [(None, "a b c", None, "s3"), (5, "other text under a repeated id", None, "s1"), (7, "twice", None, "s2"),
             (7, "twice", None, "s2"), (300, "w " * 30_000, None, "s3")]
    labels = {i: (pick.randint(0, 1), pick.randint(0, 1)) for i in range(0, 300, 3)}
    marks = spark.createDataFrame([(i, *l, "x") for i, l in labels.items()] + [(None, 1, 1, "x"), (1, None, None, "x")],
                                  "doc_id long, quality int, toxic int, text string")
    documents = frame(spark, rows)
    failures = filter_audit.text_failures(F.col("text"))
    found = filter_audit.filter_orders(filter_audit.failure_counts(documents, failures, "E", marks), "ABCDE").collect()
    assert sorted(map(tuple, found)) == audit_by_hand(rows, labels)
    assert filter_audit.failure_counts(documents.limit(0), failures, "E", marks).count() == 0
