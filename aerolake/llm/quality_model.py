"""Ordinal quality grades of texts by cumulative-link regression on hashed text.

Graded ratings 0 < 1 < ... < K share one vector of weights: a text's merit ``m`` is
the mean weight of its hashed features, and it has grade ``k`` or more with
probability ``sigmoid(m - threshold[k])``, the thresholds being in order. That gives an
expected grade for ranking and tail probabilities for selection, and a few ratings of a
rare grade still profit from all others.

Features are a word, its last two bytes (endings, stray symbols), and whether it repeats the word
before it. The model is fitted on a bounded sample of rated texts; scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.labelled import labelled_sample
from aerolake.llm.memory import release_memory, releasing
from aerolake.llm.text_hash import mix, words_of

#: Hashed features, and rated texts that the model is fitted on at most.
FEATURES = 1 << 16
SAMPLE = 4000
STEPS = 250


@dataclass(frozen=True)
class GradeModel:
    """Weights shared by all grades, and the merit at which each next grade becomes likelier than not."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, merit: np.ndarray) -> np.ndarray:
        """Probability of grade 1 or more, 2 or more, ... for each merit."""
        return 1 / (1 + np.exp(-np.clip(merit[:, None] - self.thresholds[None, :], -50, 50)))


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(features, bounds)`` for groups of rows: three hashed features per word, 0 where a word does not repeat."""
    for bounds, words, _, endings in words_of(texts, edges=True):
        repeats = np.zeros(len(words), dtype=np.uint64)
        repeats[1:] = words[1:] == words[:-1]
        size = np.uint64(FEATURES - 2)
        found = np.stack((words % size + np.uint64(2), mix(endings + np.uint64(1)) % size + np.uint64(2), repeats), axis=1)
        yield found.astype(np.int32), bounds


def merits(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The mean weight of every text's features; 0 for texts without words."""
    out = []
    for features, bounds in text_features(texts):
        sums = np.concatenate(([0.0], np.cumsum(weights[features].sum(axis=1))))
        out.append((sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1))
    return np.concatenate([*out, np.zeros(0)])


def fit_grades(texts: list[str | None], grades: np.ndarray, steps: int = STEPS) -> GradeModel:
    """Fit weights and thresholds by Adam on the log-likelihood; grades run from 0 up."""
    parts, row = [], 0
    for features, bounds in text_features(pa.array(texts, pa.string())):  # each group of texts is counted on its own, which keeps memory low
        n = np.diff(bounds)
        cell, count = np.unique(np.repeat(np.arange(len(n)), 3 * n) * FEATURES + features.ravel(), return_counts=True)
        cell, count = cell[cell % FEATURES > 0], count[cell % FEATURES > 0]
        parts.append(((row + cell // FEATURES).astype(np.int32), (cell % FEATURES).astype(np.int32), (count / n[cell // FEATURES]).astype(np.float32)))
        row += len(n)
    rows, columns, values = (np.concatenate(p) for p in zip(*parts))
    del parts

    above = grades[:, None] > np.arange(grades.max())[None, :]
    share = np.clip(above.mean(axis=0), 0.01, 0.99)
    parameters = np.concatenate((np.zeros(FEATURES), np.log((1 - share) / share)))
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        model = GradeModel(parameters[:FEATURES], parameters[FEATURES:])
        merit = np.bincount(rows, values * model.weights[columns], minlength=len(grades))
        missing = model.tails(merit) - above
        slope = np.bincount(columns, values * missing.sum(axis=1)[rows], minlength=FEATURES) / len(grades)
        gradient = np.concatenate((slope + 1e-7 * model.weights, -missing.mean(axis=0)))
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        parameters = parameters - 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        parameters[FEATURES:] = np.maximum.accumulate(parameters[FEATURES:])
    return GradeModel(parameters[:FEATURES], parameters[FEATURES:])


def train_grades(
    docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade", sample: int = SAMPLE
) -> GradeModel:
    """Fit on at most ``sample`` of the documents that ``ratings`` grades (see :func:`labelled_sample`).

    Grades keep their numbers where some do not occur: with only 1 and 2, every text has grade 1 or more. With a
    single grade, every text has it; without any, the model knows none.
    """
    rows = labelled_sample(docs, ratings, id_col, text_col, grade_col, sample)
    grades = np.array([label for _, label in rows], dtype=np.int64)
    if len(set(grades.tolist())) < 2:
        return GradeModel(np.zeros(FEATURES), np.full(grades.max(initial=0), -np.inf))
    model = fit_grades([text for text, _ in rows], grades)
    release_memory()
    # No rating lies below the least one, so reaching it is certain rather than merely likely.
    return GradeModel(model.weights, np.where(np.arange(len(model.thresholds)) < grades.min(), -np.inf, model.thresholds))


def score_grades(docs: DataFrame, model: GradeModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, expected_grade, tails)`` per row; ``tails[k - 1]`` is the probability of grade ``k`` or more.

    NULL and blank texts have merit 0. Repeated rows score alike; other columns are ignored.
    """
    slim = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = model.tails(merits(batch.column(1), model.weights))
            lists = pa.array(list(tails), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tails.sum(axis=1)), lists], ["id", "expected_grade", "tails"])

    return slim.mapInArrow(releasing(run), "id long, expected_grade double, tails array<double>")
