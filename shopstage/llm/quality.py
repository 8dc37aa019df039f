"""Text quality grades by ordinal (cumulative-link) regression on hashed words.

All grades share one weight per hashed word; ordered thresholds divide the weighted sum into
grades.  The model gives the expected grade and the probability of reaching the top grade,
by which texts are selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstage.llm.text import text_in, text_slices, texts_of, word_hashes

FEATURES = 1 << 18
#: Rated texts that the model is fitted on, about; drawn by a hash of the id.
SAMPLE_ROWS = 12_000
#: Learning rate, penalty, texts in a step and steps; few ratings are passed more often.
RATE, L2, BATCH, STEPS = 0.3, 1e-4, 128, 1100


def word_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashed distinct words of each text."""
    for _, data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets)
        words = (words >> np.uint64(64 - 18)).astype(np.int64)
        for lo, hi in zip(first[:-1], first[1:]):
            yield np.unique(words[lo:hi])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(features: list[np.ndarray], grades: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """(word weights, ``top`` ordered thresholds) for grades 0 to ``top``."""
    weights, squares = np.zeros(FEATURES), np.full(FEATURES, 1e-6)
    shares = np.clip([np.mean(grades <= k) for k in range(top)], 0.01, 0.99)
    thresholds = np.maximum.accumulate(np.log(shares / (1 - shares)))
    rng = np.random.default_rng(5)
    parts = max(1, len(grades) // BATCH)
    for _ in range(-(-STEPS // parts)):
        for rows in np.array_split(rng.permutation(len(grades)), parts):
            at = np.concatenate([features[i] for i in rows])
            owner = np.repeat(np.arange(len(rows)), [len(features[i]) for i in rows])
            score = np.bincount(owner, weights[at], len(rows))
            edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
            upper, lower = (np.where(np.isinf(e), e > 0, _sigmoid(np.where(np.isinf(e), 0, e) - score)) for e in (edges[grades[rows] + 1], edges[grades[rows]]))
            chance = np.maximum(upper - lower, 1e-9)
            slope = np.bincount(at, (1 - upper - lower)[owner], FEATURES) / len(rows) + L2 * weights
            squares += slope**2
            weights -= RATE * slope / np.sqrt(squares) * (slope != 0)
            for k in range(top):
                pull = np.where(grades[rows] == k, -upper * (1 - upper), 0) + np.where(grades[rows] == k + 1, lower * (1 - lower), 0)
                thresholds[k] -= 0.1 * (pull / chance).mean()
            thresholds = np.maximum.accumulate(thresholds)
    return weights, thresholds


def _fit(sample: pd.DataFrame, top: int) -> pd.DataFrame:
    sample = sample.sort_values("id")
    weights, thresholds = fit_grades([np.frombuffer(f, dtype="<i4") for f in sample["features"]], sample["grade"].to_numpy(dtype=np.int64), top)
    return pd.DataFrame({"weights": [weights.astype("<f4").tobytes()], "thresholds": [thresholds.tolist()]})


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = pa.array([f.astype("<i4").tobytes() for f in word_features(batch.column(1))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), features, batch.column(2)], names=["id", "features", "grade"])


def _grade(batches: Iterator[pa.RecordBatch], weights: np.ndarray, thresholds: np.ndarray, text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = np.array([weights[f].sum() for f in word_features(text_in(batch, text_column))])
        above = _sigmoid(scores[:, None] - thresholds)
        found = [batch.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, -1]), *batch.columns[2 - pa.types.is_struct(batch.column(1).type):]]
        yield pa.RecordBatch.from_arrays(found, names=["doc_id", "expected_grade", "top_chance", "row"][:len(found)])


def grade_texts(docs: DataFrame, ratings: DataFrame, top: int, id_column: str = "doc_id", text_column: str = "text",
                sample_rows: int = SAMPLE_ROWS, whole_rows: bool = False) -> DataFrame:
    """Grade every text after ``ratings(doc_id, grade)``, whole grades from 0 to ``top``.

    Returns ``doc_id``, ``expected_grade`` and ``top_chance``, the probability of grade
    ``top``.  Ratings that are null or out of range are left out; null and empty texts are
    graded by the thresholds alone.  Without any rating all texts get the top grade.  The
    model is fitted on the words of about ``sample_rows`` rated texts.  With ``whole_rows``
    each row of ``docs`` is returned too, as ``row``, so that selecting needs no join.
    """
    texts = texts_of(docs, id_column, text_column)
    rated = ratings.where(F.col("grade").between(0, top)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("grade").alias("grade"))
    share = int(min(1.0, sample_rows / max(rated.count(), 1)) * (1 << 20))
    sample = (texts.join(rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share), "doc_id")
              .select(F.col("doc_id").alias("id"), "text", F.col("grade").cast("long").alias("grade"))
              .mapInArrow(_features, "id long, features binary, grade long"))
    model = sample.groupBy().applyInPandas(lambda rows: _fit(rows, top), "weights binary, thresholds array<double>").collect()
    weights = np.frombuffer(model[0].weights, dtype="<f4") if model else np.zeros(FEATURES, dtype="<f4")
    thresholds = np.array(model[0].thresholds) if model else np.full(top, -40.0)
    texts = texts_of(docs, id_column, text_column, whole_rows)
    row = f", row {texts.schema['row'].dataType.simpleString()}" if whole_rows else ""
    return texts.mapInArrow(lambda b: _grade(b, weights, thresholds, text_column), f"doc_id long, expected_grade double, top_chance double{row}")
