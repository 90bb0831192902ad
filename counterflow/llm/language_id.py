"""Language identification by unigram pieces, summed over all segmentations of each word.

Each language has a probability for every piece of a fixed public vocabulary. A word's probability in a language is
the sum, over all ways to cut it into pieces, of the product of their probabilities; the forward algorithm adds
them up in one pass. A text's languages are compared by the product over its words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterflow.llm.components import stored
from counterflow.llm.labelled import held_out, sample_rows

UNKNOWN = "und"
_FLOOR = 1e-7  # of a character that the language's texts lacked


def vocabulary_pieces(model_path: str) -> list[str]:
    """Pieces of letters in a SentencePiece vocabulary, in lower case and without the word mark."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    marked = (model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return sorted({piece for piece in marked if piece.isalpha()})


def letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def stretches(word: str, longest: int) -> list[str]:
    """The word's letters, cut after every ``longest``. Without spaces in a script, a whole paragraph is one word."""
    spelled = letters(word)
    return [spelled[start:start + longest] for start in range(0, len(spelled), longest)]


class Segmenter:
    """Finds the vocabulary pieces in a word; every single character is a piece as well."""

    def __init__(self, pieces: tuple[str, ...]):
        self.automaton = ahocorasick.Automaton()
        for piece in pieces:
            self.automaton.add_word(piece, piece)
        if pieces:
            self.automaton.make_automaton()

    def arcs(self, word: str) -> list[tuple[int, int, str]]:
        """``(start, end, piece)`` of every piece in the word, ordered by end."""
        found = [(end + 1 - len(piece), end + 1, piece) for end, piece in self.automaton.iter(word)] if len(self.automaton) else []
        singles = {start for start, end, _ in found if end == start + 1}
        return sorted(found + [(i, i + 1, c) for i, c in enumerate(word) if i not in singles], key=lambda arc: arc[1])


@lru_cache(maxsize=2)
def segmenter(pieces: tuple[str, ...]) -> Segmenter:
    return Segmenter(pieces)


def forward(arcs: list[tuple[int, int, str]], length: int, probabilities: dict[str, float]) -> float:
    """Log of the word's probability, summed over its segmentations. Values are rescaled as they get small."""
    sums, shift = [1.0, *[0.0] * length], 0.0
    for start, end, piece in arcs:
        if sums[start]:
            sums[end] += sums[start] * max(probabilities.get(piece, 0.0), _FLOOR if end == start + 1 else 0.0)
        if 0 < sums[end - 1] < 1e-100:
            for i in range(max(0, end - 32), end + 1):
                sums[i] *= 1e100
            shift -= 100 * math.log(10)
    return math.log(sums[length]) + shift if sums[length] else -1e9


def expected_counts(arcs: list[tuple[int, int, str]], length: int, probabilities: dict[str, float] | None) -> Counter:
    """How often each piece is used, over all segmentations of the word by their probability."""
    weigh = ((lambda piece: probabilities.get(piece, _FLOOR if len(piece) == 1 else 0.0)) if probabilities is not None
             else (lambda piece: 1e-3))
    before, after, used = [1.0, *[0.0] * length], [*[0.0] * length, 1.0], Counter()
    for start, end, piece in arcs:
        before[end] += before[start] * weigh(piece)
    for start, end, piece in sorted(arcs, key=lambda arc: -arc[0]):
        after[start] += weigh(piece) * after[end]
    if before[length]:
        for start, end, piece in arcs:
            used[piece] += before[start] * weigh(piece) * after[end] / before[length]
    return used


def learn_languages(documents: DataFrame, pieces: list[str], most_examples: int = 4000, turns: int = 2,
                    longest_word: int = 40, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "lang") -> dict[str, dict[str, float]]:
    """Piece probabilities of each language, from about ``most_examples`` labelled documents that aren't held out.

    Expectation-maximisation over the examples' distinct words; those of more than ``longest_word`` letters count as
    several. Counting runs on the executors; only piece totals, bounded by the vocabulary, come to the driver.
    """
    spark = documents.sparkSession
    labelled = documents.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull() & ~held_out(id_column))
    sample = sample_rows(labelled, id_column, most_examples)

    def count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts: dict[str, Counter] = defaultdict(Counter)
            for label, text in zip(frame["label"], frame["text"]):
                counts[label].update(part for word in text.lower().split() for part in stretches(word, longest_word))
            yield pd.DataFrame([(label, w, n) for label, c in counts.items() for w, n in c.items()],
                               columns=["label", "word", "n"])

    words = stored(sample.select(F.col(label_column).alias("label"), F.col(text_column).alias("text"))
                   .mapInPandas(count_words, "label string, word string, n long")
                   .groupBy("label", "word").agg(F.sum("n").alias("n")))
    model: dict[str, dict[str, float]] = {}
    known = tuple(pieces)
    for _ in range(turns):
        shared = spark.sparkContext.broadcast((known, model))

        def count_pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            vocabulary, current = shared.value
            find, totals = segmenter(vocabulary), defaultdict(Counter)
            for frame in frames:
                for label, word, n in zip(frame["label"], frame["word"], frame["n"]):
                    for piece, used in expected_counts(find.arcs(word), len(word), current.get(label)).items():
                        totals[label][piece] += n * used
            yield pd.DataFrame([(label, p, v) for label, c in totals.items() for p, v in c.items()],
                               columns=["label", "piece", "used"])

        totals = words.mapInPandas(count_pieces, "label string, piece string, used double").groupBy(
            "label", "piece").agg(F.sum("used").alias("used")).where("used > 1e-3").toPandas()
        model = {}
        for label, part in totals.sort_values(["label", "piece"]).groupby("label"):
            model[label] = dict(zip(part["piece"], part["used"] / part["used"].sum()))
    return model


class LanguageScorer:
    """Compares texts' languages. Words are scored once and remembered, many new ones at a time."""

    LONG = 40  # letters; longer words could underflow and are scored one by one

    def __init__(self, model: dict[str, dict[str, float]], most_words: int = 400_000):
        self.labels, self.model, self.most_words = sorted(model), model, most_words
        self.known = sorted(set().union(*model.values())) if model else []
        self.find = segmenter(tuple(self.known))
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.known):
            self.automaton.add_word(piece, i)
        if self.known:
            self.automaton.make_automaton()
        self.lengths = np.array([len(piece) for piece in self.known], np.int64)
        self.chances = np.array([[model[label].get(piece, 0.0) for label in self.labels] for piece in self.known])
        if self.known:  # every single character has at least the floor, added apart
            self.chances[self.lengths == 1] = np.maximum(self.chances[self.lengths == 1] - _FLOOR, 0)
        self.forget()

    def forget(self) -> None:
        self.row_of: dict[str, int] = {}
        self.scores = np.zeros((1, len(self.labels)))  # row 0: words without letters

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language: the forward algorithm on all words side by side."""
        last = np.array([len(word) for word in words])
        # One search through all words; no piece reaches over the line feeds between them.
        found = chain.from_iterable(self.automaton.iter("\n".join(words)))
        place, piece = np.fromiter(found, np.int64).reshape(-1, 2).T
        row = np.repeat(np.arange(len(words)), last + 1)[place]
        end = place + 1 - (np.cumsum(last + 1) - last - 1)[row]
        length = self.lengths[piece]
        step = end * (self.LONG + 1) + length
        order = np.argsort(step, kind="stable")
        row, end, piece, length, step = (values[order] for values in (row, end, piece, length, step))
        borders = np.flatnonzero(np.diff(step, prepend=-1)).tolist() + [len(step)]
        steps = iter(zip(borders, borders[1:]))
        ahead = next(steps, None)
        sums = np.zeros((int(last.max()) + 1, len(words), len(self.labels)))
        sums[0] = 1
        for at in range(1, len(sums)):
            sums[at] = sums[at - 1] * _FLOOR
            while ahead and end[ahead[0]] == at:  # pieces of one length, so each word comes once
                part = slice(*ahead)
                sums[at, row[part]] += sums[at - length[ahead[0]], row[part]] * self.chances[piece[part]]
                ahead = next(steps, None)
        return np.log(sums[last, np.arange(len(words))])

    def remember(self, words: set[str]) -> dict[str, np.ndarray]:
        """Score the words not seen yet. The scores of long ones, which rarely come twice, are returned and not kept."""
        if len(self.row_of) > self.most_words:
            self.forget()
        new, long = {}, {}
        for word in words:
            if word not in self.row_of:
                spelled = letters(word)
                (new if len(spelled) <= self.LONG else long)[word] = spelled
        self.row_of |= dict.fromkeys((word for word, spelled in new.items() if not spelled), 0)
        short = [word for word, spelled in new.items() if spelled]
        for start in range(0, len(short), 10_000):
            part = short[start:start + 10_000]
            self.row_of |= {word: len(self.scores) + n for n, word in enumerate(part)}
            self.scores = np.concatenate([self.scores, self.score_words([new[word] for word in part])])
        return {word: self.score_long(spelled) for word, spelled in long.items()}

    def score_long(self, word: str) -> np.ndarray:
        """Log probability of a word of any length in each language."""
        arcs = self.find.arcs(word)
        return np.array([forward(arcs, len(word), self.model[label]) for label in self.labels])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text."""
        if not self.labels:
            return [(UNKNOWN, 0.0)] * len(texts)
        found = []
        for start in range(0, len(texts), 256):
            split = [(text or "").lower().split() for text in texts[start:start + 256]]
            long = self.remember(set().union(*split))
            for words in split:
                rows = np.fromiter((self.row_of.get(word, 0) for word in words), np.int64, len(words))
                apart = [long[word] for word in words if word in long] if long else []
                if rows.any() or apart:
                    logs = self.scores[rows].sum(axis=0) + sum(apart)
                    best = int(logs.argmax())
                    found.append((self.labels[best], float(1 / np.exp(logs - logs[best]).sum())))
                else:
                    found.append((UNKNOWN, 0.0))
        return found


def identify_languages(documents: DataFrame, model: dict[str, dict[str, float]], id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``(id, held_out, lang_pred, score)`` for every row of ``documents``.

    ``score`` is the language's share among the learned ones. Null texts and texts without a letter are ``und`` with
    score 0, as is every text if nothing was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(id_column).alias("id"), held_out(id_column).alias("held_out"),
                            F.col(text_column).alias("text"))

    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = LanguageScorer(shared.value)
        for frame in frames:
            found = pd.DataFrame(scorer.predict(frame["text"].tolist()), columns=["lang_pred", "score"])
            yield pd.concat([frame[["id", "held_out"]].reset_index(drop=True), found], axis=1)

    schema = f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double"
    return rows.mapInPandas(each, schema).withColumnRenamed("id", id_column)
