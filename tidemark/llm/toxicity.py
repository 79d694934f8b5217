"""Severity grades of toxic text by cumulative-link ordinal regression.

One weight per hashed word is shared by all ordered thresholds: the chance that a text's
grade is above k is ``sigmoid(score - threshold_k)``. The expected severity is the sum of
these chances, from 0 (clean) to the highest grade. The model is fitted on a bounded
sample of labelled rows; scoring covers every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import WordHashes
from tidemark.llm.storage import bounded_batches

N_FEATURES = 1 << 18
#: Labelled rows used for fitting, chosen by the smallest hashes of their ids.
SAMPLE_ROWS = 8_000
#: How strongly a word must depend on the label to get a weight (G-test; chance alone reaches this once in a million words).
LEAST_ASSOCIATION = 24.0


def word_features(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text's distinct words and their values.

    Values grow with a word's share of the text and level off, so that neither the length
    of a text nor one word said very often decides alone.
    """
    words = (text or "").lower().encode().translate(_LETTERS).split()
    features, counts = np.unique(hashes.array(words) % np.uint64(N_FEATURES), return_counts=True)
    return features.astype(np.int64), np.minimum(1.0, 200.0 * counts / max(len(words), 50))


_LETTERS = bytes(c if c >= 0x80 or 97 <= c <= 122 else 32 for c in range(256))


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Chance that the grade is above 0, above 1, ... for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit_severity(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, penalty: float = 1e-4,
                 steps: int = 400, rate: float = 0.1) -> SeverityModel:
    """Fit by gradient steps (Adam) on the mean log-likelihood of the grades 0..K.

    Without rows, or with a single grade, the model gives everything that grade (0 without rows).
    """
    top = int(grades.max(initial=0))
    if len(rows) == 0 or len(np.unique(grades)) < 2:
        return SeverityModel(np.zeros(N_FEATURES), np.full(max(top, 1), -50.0 if top else 50.0))
    features = np.concatenate([f for f, _ in rows])
    used, columns = np.unique(features, return_inverse=True)
    values = np.concatenate([v for _, v in rows])
    owners = np.repeat(np.arange(len(rows)), [len(f) for f, _ in rows])
    # Thresholds start at the grades' observed shares and stay ordered: the first, then positive steps.
    shares = np.array([np.clip((grades > k).mean(), 1e-3, 1 - 1e-3) for k in range(top)])
    start = np.log((1 - shares) / shares)
    params = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    first, second = np.zeros_like(params), np.zeros_like(params)
    n, at = len(used), np.arange(len(rows))
    for step in range(1, steps + 1):
        weights, steps_up = params[:n], np.exp(params[n + 1:])
        cuts = np.concatenate([[-np.inf], params[n] + np.concatenate([[0], np.cumsum(steps_up)]), [np.inf]])
        scores = np.bincount(owners, values * weights[columns], len(rows))
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - cuts, -500, 500)))  # chance of grade < k
        slope = below * (1 - below)
        chance = np.maximum(below[at, grades + 1] - below[at, grades], 1e-12)
        upper, lower = slope[at, grades + 1] / chance, slope[at, grades] / chance
        by_cut = np.bincount(grades, lower, top + 1)[1:] - np.bincount(grades, upper, top + 1)[:-1]
        pull = np.cumsum(by_cut[::-1])[::-1]  # a threshold's move shifts all those after it
        gradient = np.concatenate([np.bincount(columns, values * (upper - lower)[owners], n),
                                   pull[:1], pull[1:] * steps_up]) / len(rows)
        gradient[:n] += penalty * weights
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient ** 2 - second)
        params -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(N_FEATURES)
    weights[used] = params[:n]
    return SeverityModel(weights, params[n] + np.concatenate([[0], np.cumsum(np.exp(params[n + 1:]))]))


def grade_toxic_rows(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """Ordered grades from yes/no labels: 0 for clean rows, 1 or 2 for toxic ones.

    A toxic row is severe (2) when words typical of toxic rows (found in at least ten times the
    share of toxic as of clean rows, and in 1% of the toxic) weigh more in it than in half of the toxic rows.
    """
    grades = toxic.astype(np.int64)
    if toxic.all() or not toxic.any():
        return grades
    seen = [np.bincount(np.concatenate([f for (f, _), t in zip(rows, toxic) if t == kind]), minlength=N_FEATURES)
            / (toxic == kind).sum() for kind in (False, True)]
    typical = (seen[1] >= 0.01) & (seen[1] >= 10 * seen[0])
    weight = np.array([v[typical[f]].sum() for f, v in rows])
    grades[toxic & (weight > np.median(weight[toxic]))] = 2
    return grades


def _surprise(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return np.where(observed > 0, observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-12)), 0)


def telling_words(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """Which features toxic and clean rows hold to a different extent, beyond chance.

    Without this choice the model learns toxic rows by heart from their rare words, and the typical words get too little weight.
    """
    total, bad = len(rows), int(toxic.sum())
    if bad in (0, total):
        return np.zeros(N_FEATURES, bool)
    held = np.bincount(np.concatenate([f for f, _ in rows]), minlength=N_FEATURES).astype(float)
    both = np.bincount(np.concatenate([f for (f, _), t in zip(rows, toxic) if t]), minlength=N_FEATURES).astype(float)
    groups = [(both, bad, held), (bad - both, bad, total - held), (held - both, total - bad, held),
              (total - bad - held + both, total - bad, total - held)]
    return 2 * sum(_surprise(observed, side * word / total) for observed, side, word in groups) >= LEAST_ASSOCIATION


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int = SAMPLE_ROWS
                    ) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Features and yes/no labels of at most ``limit`` labelled rows, the same ones on every run."""
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [word_features(text.as_py(), hashes) for text in batch.column(0)]
            yield pa.record_batch([pa.array([f.astype("<i4").tobytes() for f, _ in found], pa.binary()),
                                   pa.array([v.astype("<f4").tobytes() for _, v in found], pa.binary()),
                                   batch.column(1).cast(pa.int64()), batch.column(2).cast(pa.int64())],
                                  names=["features", "values", "label", "place"])

    rows = (texts.select("text", "label", F.xxhash64("doc_id", "text").alias("place"))
            .mapInArrow(features, "features binary, values binary, label long, place long").collect())
    rows.sort(key=lambda r: (r.place, r.label))
    return ([(np.frombuffer(r.features, "<i4").astype(np.int64), np.frombuffer(r["values"], "<f4").astype(float))
             for r in rows], np.array([r.label > 0 for r in rows], bool))


def train_on_labels(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = SAMPLE_ROWS) -> SeverityModel:
    """A model of the labels; if no word tells toxic rows from clean ones, it finds no text toxic."""
    rows, toxic = labelled_sample(docs, labels, label, limit)
    telling = telling_words(rows, toxic)
    model = fit_severity([(f[telling[f]], v[telling[f]]) for f, v in rows], grade_toxic_rows(rows, toxic))
    if not telling.any() and not toxic.all():
        model.thresholds = np.maximum(model.thresholds, 0.0)
    return model


def score_severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Add ``severity`` (expected grade) and ``toxic`` (more likely above grade 0 than not).

    Null and empty texts score 0 and are not toxic. Columns of the same names are replaced.
    """
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<severity: double, toxic: boolean>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            found = [word_features(text, hashes) for text in texts]
            scores = np.array([values @ shared.value.weights[features] for features, values in found])
            above = shared.value.above(scores)
            wordless = np.array([len(features) == 0 for features, _ in found], bool)
            above[wordless] = 0
            yield pd.DataFrame({"severity": above.sum(axis=1), "toxic": above[:, 0] > 0.5})

    names = [c for c in docs.columns if c not in ("severity", "toxic")]
    scored = docs.select(*names, score(F.col(text).cast("string")).alias("_scored"))
    return scored.select(*names, "_scored.severity", "_scored.toxic")
