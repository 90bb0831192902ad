"""Toxicity by a factorization machine over hashed terms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from counterflow.llm.labelled import held_out, sample_rows
from counterflow.llm.pieces import Memo, worker_state

BUCKETS = 1 << 18
_EDGES = b".,;:!?\"'()[]{}<>*_-"

def _buckets() -> Memo:
    """Hash bucket of each word, without punctuation around it."""
    return Memo(lambda word: xxhash.xxh32_intdigest(word.strip(_EDGES)) % BUCKETS)


def terms(text: str | None) -> set[int]:
    """Hash buckets of the text's distinct words, in lower case and without punctuation around them."""
    return set(map(worker_state(_buckets).__getitem__, set((text or "").lower().encode().split())))


@F.pandas_udf(ArrayType(IntegerType()))
def _terms_of(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: sorted(terms(text)))


@dataclass
class FactorizationMachine:
    """Logistic model with a weight for each term and, through factors, one for each pair of terms."""

    chosen: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, present: np.ndarray) -> np.ndarray:
        """``present``: a row for each text, with 1 for each chosen term that it holds."""
        pairs = (present @ self.factors) ** 2 - present @ self.factors ** 2
        return self.bias + present @ self.weights + pairs.sum(axis=1) / 2

    def scores(self, texts: pd.Series) -> pd.Series:
        column = {bucket: i for i, bucket in enumerate(self.chosen.tolist())}
        logits = np.empty(len(texts))
        for start in range(0, len(texts), 1024):
            part = texts.iloc[start:start + 1024]
            present = np.zeros((len(part), len(column)))
            for row, text in enumerate(part):
                present[row, [column[t] for t in terms(text) & column.keys()]] = 1
            logits[start:start + 1024] = self.logits(present)
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))))


def choose_terms(examples: list[np.ndarray], labels: np.ndarray, most: int, least_documents: int = 4) -> np.ndarray:
    """Buckets whose presence depends most on the label (chi-squared over 15, so hardly by chance)."""
    positive = np.zeros(BUCKETS)
    total = np.zeros(BUCKETS)
    for buckets, label in zip(examples, labels):
        total[buckets] += 1
        positive[buckets] += label
    n, p = len(labels), max(labels.sum(), 1)
    expected = total * p / n
    with np.errstate(divide="ignore", invalid="ignore"):
        chi = n * (positive - expected) ** 2 / (expected * (n - total) * (1 - p / n))
    chi[(total < least_documents) | ~np.isfinite(chi) | (chi < 15)] = 0
    best = np.argsort(-chi, kind="stable")[:most]
    return best[chi[best] > 0]


def choose_partners(examples: list[np.ndarray], labels: np.ndarray, chosen: np.ndarray, most: int,
                    least_documents: int = 4) -> np.ndarray:
    """Further buckets on which the label depends among the examples that hold one of the ``chosen``.

    A word that is common in harmless texts can be what makes an ambiguous one toxic. The dependence is measured by the
    log-likelihood ratio, and has to be so strong that chance would hardly bring it about in any of the pairs compared.
    """
    sizes = np.array([len(buckets) for buckets in examples])
    known, column, total = np.unique(np.concatenate(examples), return_inverse=True, return_counts=True)
    columns = np.split(column, np.cumsum(sizes)[:-1])
    candidate = (total >= least_documents) & ~np.isin(known, chosen)
    enough = 2 * np.log(max(len(chosen) * candidate.sum(), 1)) + 6
    strongest = np.zeros(len(known))
    holders = np.split(np.argsort(column, kind="stable"), np.cumsum(total)[:-1])
    example = np.repeat(np.arange(len(examples)), sizes)

    def surprise(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))

    for term in np.searchsorted(known, chosen):
        held = example[holders[term]]
        toxic = held[labels[held] > 0]
        n, p = len(held), len(toxic)
        if not 0 < p < n:
            continue
        both = np.bincount(np.concatenate([columns[i] for i in held]), minlength=len(known))
        tried = np.flatnonzero(candidate & (both >= least_documents))
        k = both[tried]
        x = np.bincount(np.concatenate([columns[i] for i in toxic]), minlength=len(known))[tried]
        ratio = 2 * (surprise(x, k * p / n) + surprise(k - x, k * (n - p) / n)
                     + surprise(p - x, (n - k) * p / n) + surprise(n - k - p + x, (n - k) * (n - p) / n))
        strongest[tried] = np.maximum(strongest[tried], ratio)
    best = np.argsort(-strongest, kind="stable")[:most]
    return known[best[strongest[best] >= enough]]


def fit(examples: list[np.ndarray], labels: np.ndarray, factors: int = 4, steps: int = 400,
        rate: float = 0.05, decay: float = 1e-3, seed: int = 5) -> FactorizationMachine:
    """Fit by Adam on all examples at once. Without examples of both labels, every score is the labels' smoothed mean.

    Terms are chosen by themselves and for what they add to one of those; of each kind, no more than a quarter of the
    examples, as weights for more could not be told from chance.
    """
    labels = np.asarray(labels, float)
    most_terms = len(labels) // 4
    chosen = choose_terms(examples, labels, most_terms) if 0 < labels.sum() < len(labels) else np.zeros(0, int)
    if len(chosen):
        chosen = np.concatenate([chosen, choose_partners(examples, labels, chosen, most_terms)])
    base = (labels.sum() + 0.5) / (len(labels) + 5)
    model = FactorizationMachine(chosen, float(np.log(base / (1 - base))), np.zeros(len(chosen)),
                                 np.random.default_rng(seed).normal(0, 0.05, (len(chosen), factors)))
    if not len(chosen):
        return model
    present = np.array([np.isin(chosen, buckets) for buckets in examples], float)
    values = [np.array([model.bias]), model.weights, model.factors]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        model.bias, model.weights, model.factors = float(values[0][0]), values[1], values[2]
        error = (1 / (1 + np.exp(-np.clip(model.logits(present), -500, 500))) - labels) / len(labels)
        summed = present @ model.factors
        slopes = [np.array([error.sum()]), present.T @ error + decay * model.weights / 10,
                  present.T @ (error[:, None] * summed) - (present.T @ error)[:, None] * model.factors
                  + decay * model.factors]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            values[i] = values[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    model.bias, model.weights, model.factors = float(values[0][0]), values[1], values[2]
    return model


def learn_toxicity(documents: DataFrame, labels: DataFrame, most_examples: int = 8000, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic") -> FactorizationMachine:
    """Fit on about ``most_examples`` labelled documents that aren't held out; all of them if there are fewer.

    Only the examples' hashed terms come to the driver. Rows without a label are left out; a document labelled
    more than once counts with its highest label.
    """
    known = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull() & ~held_out(id_column))
             .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("label")))
    sample = sample_rows(known, "id", most_examples)
    found = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
             .join(F.broadcast(sample), "id").select("id", "label", _terms_of("text").alias("terms"))).toPandas()
    found = found.sort_values("id").drop_duplicates("id")
    return fit([np.asarray(t, int) for t in found["terms"]], found["label"].to_numpy(float))


def toxicity_score(model: FactorizationMachine, text: Column) -> Column:
    """Score of a text from 0 to 1, higher for likelier toxic; null and empty texts have no terms."""
    return F.pandas_udf(lambda texts: model.scores(texts), DoubleType())(text)


def score_toxicity(documents: DataFrame, model: FactorizationMachine, threshold: float = 0.5,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, held_out, score, predicted)`` for every row: its whole text's score, and 1 from ``threshold`` on."""
    scored = documents.select(F.col(id_column), held_out(id_column).alias("held_out"),
                              toxicity_score(model, F.col(text_column)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
