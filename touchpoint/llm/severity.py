"""Severity of toxic language by ordinal regression.

A text is the set of its words, hashed to BUCKETS features. The cumulative-link model gives every
feature one weight, whatever the grade, and every step from one grade to the next a threshold:
P(grade > k) = logistic(score - threshold_k). The sum of these is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoint.llm.wordhash import ALPHANUMERIC, buffer_of, slices, words_of

BUCKETS = 1 << 18
#: Labelled texts that the model is fitted on, by least hash of their doc_id.
MOST_LABELLED = 10_000
ROUNDS = 60
STEP = 0.5
#: A feature gets a weight if the mean grade of its texts is this many standard errors from that of all.
LEAST_ERRORS = 5

_SLICE = 1 << 20


class Model(NamedTuple):
    """grades: the labels in ascending order, thresholds: one fewer."""

    grades: list[float]
    weights: np.ndarray
    thresholds: np.ndarray


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of each text's different words, in order."""
    words = words_of(*buffer_of(texts), ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(words.first))
    pairs = np.unique(text * np.uint64(BUCKETS) + words.hashes % np.uint64(BUCKETS)).astype(np.int64)
    return pairs // BUCKETS, pairs % BUCKETS


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", _SLICE):
            text, feature = _features(part.column("text"))
            ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, feature.astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column("grade"), lists], ["grade", "features"])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(text: np.ndarray, feature: np.ndarray, grade: np.ndarray) -> Model:
    """text and feature: as from _features; grade: a number for each text.

    Minimizes the logistic losses of all thresholds together, by gradients scaled to each weight's own history.
    """
    grades = np.unique(grade)
    above = grade[:, None] > grades[:-1]
    weights, thresholds = np.zeros(BUCKETS), np.zeros(max(0, len(grades) - 1))
    texts = np.maximum(np.bincount(feature, minlength=BUCKETS), 1)
    apart = np.bincount(feature, (grade - grade.mean())[text], BUCKETS) / np.sqrt(texts) if len(grade) else np.zeros(BUCKETS)
    telling = np.abs(apart) > LEAST_ERRORS * grade.std() if len(grades) > 1 else np.zeros(BUCKETS, bool)
    text, feature = text[telling[feature]], feature[telling[feature]]
    if len(grades) > 1:
        thresholds = -np.log(above.mean(axis=0) / (1 - above.mean(axis=0)))
    so_far, so_far_thresholds = np.full(BUCKETS, 1e-8), np.full(len(thresholds), 1e-8)
    for _ in range(ROUNDS if len(grades) > 1 else 0):
        score = np.bincount(text, weights[feature], len(grade))
        error = _logistic(score[:, None] - thresholds) - above
        slope = np.bincount(feature, error.sum(axis=1)[text], BUCKETS) + 0.01 * weights
        so_far += slope**2
        weights -= STEP * slope / np.sqrt(so_far)
        slope = -error.sum(axis=0)
        so_far_thresholds += slope**2
        thresholds -= STEP * slope / np.sqrt(so_far_thresholds)
    return Model(grades.tolist(), weights, np.sort(thresholds))


def learn_severity(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on `docs` (doc_id, text) with a grade in `labels` (doc_id, grade); rows with nulls teach nothing."""
    chosen = labels.select("doc_id", F.col("grade").cast("double")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    rows = (
        docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("text", "grade")
        .mapInArrow(_featured, "grade double, features array<int>").toArrow()
    )
    lists = rows["features"].combine_chunks()
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    return fit(text, lists.flatten().to_numpy(), rows["grade"].to_numpy())


def with_severity(docs: DataFrame, model: Model) -> DataFrame:
    """Add `severity`, the expected grade, and `grade`, the likeliest side of each threshold, to `docs` (text).

    Columns of these names are replaced. A text without words gets the least grade, and null if none was learned.
    """
    kept = [c for c in docs.columns if c not in ("severity", "grade")]
    out = docs.select(*kept, F.lit(None).cast("double").alias("severity"), F.lit(None).cast("double").alias("grade"))
    if not model.grades:
        return out
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grades, weights, thresholds = sent.value
        steps = np.diff(grades)
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                text, feature = _features(part.column("text"))
                score = np.bincount(text, weights[feature], part.num_rows)
                passes = _logistic(score[:, None] - thresholds) * (np.bincount(text, minlength=part.num_rows) > 0)[:, None]
                found = [pa.array(grades[0] + passes @ steps), pa.array(np.array(grades)[(passes > 0.5).sum(axis=1)])]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *found], names=part.schema.names)

    return out.mapInArrow(judged, out.schema)
