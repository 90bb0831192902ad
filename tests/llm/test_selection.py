"""URL rules, source mixing, language, toxicity and nearest neighbours. All rows are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from counterflow.llm import language_id, mixing, toxicity
from counterflow.llm.nearest import nearest_vectors
from counterflow.llm.url_rules import UrlRule, judge_urls

DOCUMENTS = "doc_id long, text string, lang string, source string, id int, size string"


def test_url_rules(spark):
    rules = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.net", "/en"),
             UrlRule("block", "example.com", "/a.b")]
    cases = {"http://EXAMPLE.net/en/x?q#f": ("example.net", "/en/x", "example.net/en/", "allow"),
             "https://a.b.example.net/english": ("a.b.example.net", "/english", "example.net/en", "block"),
             "http://badexample.com/a.b": ("badexample.com", "/a.b", None, "allow"),
             "http://example.com/a.bc": ("example.com", "/a.bc", "example.com/a.b", "block"),
             "http://example.com/axb": ("example.com", "/axb", None, "allow"),
             "ftp://net?x/": ("net", "", None, "allow"), "net/": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "x://net/\n://y": ("net", "/\n://y", "net/", "block"), "": ("", "", None, "allow")}
    rows = [(i, url, "clash") for i, url in enumerate(cases)]
    frame = spark.createDataFrame(rows * 2, "page_id long, url string, host string")
    found = judge_urls(frame, rules).collect()
    assert len(found) == 2 * len(rows)
    assert {r.page_id: tuple(r)[1:] for r in found} == dict(enumerate(cases.values()))
    assert {r.verdict for r in judge_urls(frame, []).collect()} == {"allow"}
    assert judge_urls(frame.limit(0), rules).count() == 0


def test_water_filling():
    targets = mixing.water_fill({"a": 10, "b": 100, "c": 1000, "d": 0}, {"a": 5, "b": 2, "c": 1, "d": 5}, 1110, 3)
    assert targets == {"a": 30.0, "b": 300.0, "c": 780.0, "d": 0.0}


def test_mix_meets_its_targets(spark):
    pick = random.Random(8)
    rows = [(i, "w " * pick.randint(0, 60), None, pick.choice(["a", "a", "a", "b", "c", None]), 1, "x") for i in range(3000)]
    rows += [(3000, None, None, "b", 1, "x"), (3001, "\x0b\xa0 z", None, "a", 1, "x"), (3002, "w " * 50_000, None, "c", 1, "x")]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    found = mixing.mix_sources(frame, [5, 2, 1]).collect()
    source, taken, target, largest = {r[0]: r[3] for r in rows}, defaultdict(int), {}, defaultdict(int)
    for r in found:
        assert r.taken == r.size * r.copies <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        largest[source[r.doc_id]] = max(largest[source[r.doc_id]], r.size)
    assert len(found) == len(rows) and next(r.size for r in found if r.doc_id == 3001) == 2
    assert sum(target.values()) == pytest.approx(sum(r.size for r in found))
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    again = mixing.mix_sources(frame.repartition(7), [5, 2, 1]).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in found}
    assert mixing.mix_sources(frame.limit(0), [5, 2, 1]).count() == 0


def test_languages_are_told_apart(spark, pieces_path):
    pick = random.Random(9)
    words = {"en": "the of and that with thing other".split(), "de": "der und nicht schön ein über sich".split(), "fr": "les été que dans être nous pour".split()}
    rows = [(i, " ".join(pick.choices(words[lang], k=pick.randint(3, 60))), lang, "s", 1, "x")
            for i, lang in enumerate(pick.choices(list(words), k=300))]
    odd = [(900, None, "en", "s", 1, "x"), (901, "12 !?", "en", "s", 1, "x"), (902, "", None, "s", 1, "x"), (903, "the" * 40_000, None, "s", 1, "x")]
    frame = spark.createDataFrame(rows + odd, DOCUMENTS)
    pieces = language_id.vocabulary_pieces(pieces_path)
    model = language_id.learn_languages(frame, pieces)
    found = {r.doc_id: r for r in language_id.identify_languages(frame, model).collect()}
    held = [found[i].lang_pred == lang for i, _, lang, *_ in rows if found[i].held_out]
    assert len(held) > 30 and sum(held) >= 0.97 * len(held)
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.learn_languages(frame.limit(0), pieces)
    assert {r.lang_pred for r in language_id.identify_languages(frame, nothing).collect()} == {"und"}


def test_language_without_spaces_is_learned(spark, pieces_path):
    """Each made-up Chinese text is one long word; a long quotation doesn't change an English text's language."""
    pick = random.Random(13)
    english, chinese = "the of and that with thing other".split(), "的一是不了人我在有他这中大来上国"
    rows = [(i, " ".join(pick.choices(english, k=40)), "en", "s", 1, "x") for i in range(60)]
    rows += [(i, "，".join("".join(pick.choices(chinese, k=12)) for _ in range(20)), "zh", "s", 1, "x") for i in range(60, 120)]
    quoting = (900, " ".join(pick.choices(english, k=2000)) + " " + "".join(pick.choices(chinese, k=100)), None, "s", 1, "x")
    frame = spark.createDataFrame([*rows, quoting], DOCUMENTS)
    model = language_id.learn_languages(frame, language_id.vocabulary_pieces(pieces_path))
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(frame, model).collect()}
    assert found == {r[0]: r[2] for r in rows} | {900: "en"}


def test_forward_sums_all_segmentations():
    chances = {"a": 0.2, "b": 0.1, "ab": 0.3, "ba": 0.05, "aba": 0.01}
    scorer = language_id.LanguageScorer({"x": chances})

    def total(word):
        return 1.0 if not word else sum(p * total(word[len(piece):]) for piece, p in chances.items() if word.startswith(piece))

    for word in ("a", "ab", "abab", "babaabba"):
        arcs = scorer.find.arcs(word)
        assert language_id.forward(arcs, len(word), chances) == pytest.approx(np.log(total(word)))
        assert scorer.score_words([word])[0, 0] == pytest.approx(np.log(total(word)))
    unknown = "z" * 500
    assert language_id.forward(scorer.find.arcs(unknown), 500, chances) == pytest.approx(500 * np.log(1e-7))


def test_long_words_are_scored_but_not_kept():
    """Every text is one made-up word of its own, as in scripts without spaces."""
    pick = random.Random(15)
    texts = ["".join(pick.choices("ab", k=60)) for _ in range(3000)] + ["".join(pick.choices("yz", k=45)) + " yz 12" for _ in range(300)]
    scorer = language_id.LanguageScorer({"x": {"a": 0.5, "b": 0.4, "ab": 0.1}, "y": {"y": 0.5, "z": 0.5}})
    assert [label for label, _ in scorer.predict(texts)] == ["x"] * 3000 + ["y"] * 300
    assert set(scorer.row_of) == {"yz", "12"} and len(scorer.scores) == 2


def test_toxicity_needs_pairs_of_terms():
    """Two harmless terms that are toxic together: additive weights can't tell them, pair weights do."""
    pick = random.Random(10)
    seen = [(pick.random() < 0.5, pick.random() < 0.5) for _ in range(600)]
    examples = [np.array([1] * a + [2] * b + [3 + pick.randrange(9)]) for a, b in seen]
    labels = np.array([a and b for a, b in seen], float)
    model = toxicity.fit(examples, labels)
    present = np.array([np.isin(model.chosen, e) for e in examples], float)
    assert ((model.logits(present) > 0) == (labels == 1)).all()


def test_toxicity_of_a_pair_with_a_word_common_in_clean_texts():
    """Term 1 is in a fifth of all texts and as often in clean ones; only together with term 2 is it toxic."""
    draw = np.random.default_rng(14)
    ambiguous, vile = draw.random(8000) < 0.025, draw.random(8000) < 0.05
    common = draw.random(8000) < np.where(vile, 0.1, 0.2)
    labels = (common & ambiguous | vile).astype(float)
    examples = [np.append(np.flatnonzero([False, *held]), np.unique(draw.integers(10, 3000, 30)))
                for held in zip(common, ambiguous, vile)]
    assert 1 not in toxicity.choose_terms(examples, labels, 512)
    model = toxicity.fit(examples, labels)
    assert len(model.chosen) < 20
    present = np.array([np.isin(model.chosen, e) for e in examples], float)
    assert ((model.logits(present) > 0) == (labels == 1)).all()


def test_toxicity_scores(spark):
    pick = random.Random(11)
    plain = [f"w{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        rows.append((i, " ".join(pick.choices(plain, k=40) + ["Vile!", "foul."] * toxic), None, "s", 1, "x"))
        labels.append((i, int(toxic)))
    rows += [(900, None, None, "s", 1, "x"), (901, "", None, "s", 1, "x"), (902, "w1 " * 40_000 + "vile foul", None, "s", 1, "x")]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    known = spark.createDataFrame(labels + [(5, None), (None, 1), (0, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(frame, toxicity.learn_toxicity(frame, known)).collect()}
    assert all(found[i].predicted == label for i, label in labels if found[i].held_out)
    assert [found[i].predicted for i in (900, 901, 902)] == [0, 0, 1]
    untaught = toxicity.learn_toxicity(frame, known.limit(0))
    assert toxicity.score_toxicity(frame, untaught).where("score between 0 and 1").count() == len(rows)


@pytest.mark.parametrize("block_rows", [400, 32_768])
def test_nearest_by_inner_product(spark, block_rows):
    draw = np.random.default_rng(12)
    vectors = draw.normal(size=(1500, 16)) * draw.uniform(0.5, 2, size=(1500, 1))
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    found = defaultdict(list)
    for r in nearest_vectors(frame, frame.where("vec_id % 20 = 0"), block_rows=block_rows, query_rows=30).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r)
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:20]) & {r.vec_id for r in found[query]})
        assert [r.rank for r in found[query]] == list(range(1, 21))
        assert [r.score for r in found[query]] == pytest.approx([scores[r.vec_id] for r in found[query]])
        assert sorted(found[query], key=lambda r: (-r.score, r.vec_id)) == found[query]
    assert len(found) == 75 and hits >= 0.9 * 20 * 75
    few = nearest_vectors(frame.limit(5), frame.limit(2)).groupBy("query_id").count().collect()
    assert [r["count"] for r in few] == [4, 4]
    assert nearest_vectors(frame.limit(0), frame.limit(0)).count() == 0
