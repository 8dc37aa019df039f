"""Language identification by sparse multinomial logistic regression.

A text is its TF-IDF vector of character n-grams (two and three bytes of UTF-8, A-Z in lower
case, hashed), scaled to length 1.  The weights are learned one text at a time by
follow-the-regularised-leader with elastic-net penalties, which leaves most of them zero.
Texts kept out of the learning then set the temperature that turns scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstage.llm.text import text_in, text_slices, texts_of

FEATURES = 1 << 14
#: Texts that the model is fitted on, about; their share of all is drawn by a hash of the id.
SAMPLE_ROWS = 6000
#: Rows drawn at least from a language that has so many.
LEAST_ROWS = 100
RATE, SMOOTHING, L1, L2, PASSES = 0.5, 1.0, 0.02, 0.1, 3

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """How often each hashed n-gram occurs, text by text."""
    for _, data, offsets in text_slices(texts):
        b = _LOWER[data]
        pairs = b[:-1] * np.uint32(0x9E3779B1) + b[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(5) + b[2:] * np.uint32(0xC2B2AE3D)
        pairs, triples = (((x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(18)).astype(np.int64) for x in (pairs, triples))
        for lo, hi in zip(offsets[:-1], offsets[1:]):
            yield np.bincount(np.concatenate((pairs[lo:max(lo, hi - 1)], triples[lo:max(lo, hi - 2)])), minlength=FEATURES)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of this task each n-gram occurs."""
    found = np.zeros(FEATURES, dtype=np.int64)
    for batch in batches:
        for counts in gram_counts(batch.column(0)):
            found += counts > 0
    at = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["gram", "texts"])


def _weighed(at: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that occur and their values, scaled to length 1."""
    x = counts * rarity[at]
    return at, x / max(np.sqrt(x @ x), 1e-12)


def _vector(counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(counts)
    return _weighed(at, counts[at], rarity)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of each text and their counts, as packed integers."""
    for batch in batches:
        counts = [np.concatenate((at := np.flatnonzero(c), c[at])).astype("<i4").tobytes() for c in gram_counts(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.binary()), batch.column(2)], names=["id", "counts", "lang"])


def _scores(weights: np.ndarray, vector: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    at, x = vector
    return weights[:, at] @ x


def _chances(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_weights(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> np.ndarray:
    """Weights of each class by follow-the-regularised-leader."""
    z, squares = np.zeros((classes, FEATURES)), np.zeros((classes, FEATURES))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[:, at]) * np.maximum(np.abs(z[:, at]) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(squares[:, at])) / RATE + L2)

    for _ in range(PASSES):
        for (at, x), label in zip(vectors, labels):
            w = weights(at)
            slope = _chances(w @ x)
            slope[label] -= 1
            slope = slope[:, None] * x
            grown = squares[:, at] + slope**2
            z[:, at] += slope - (np.sqrt(grown) - np.sqrt(squares[:, at])) / RATE * w
            squares[:, at] = grown
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the true labels are most likely."""
    loss = lambda t: -np.log(np.maximum(_chances(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean()
    return float(min(np.geomspace(0.02, 5, 60), key=loss)) if len(labels) else 1.0


def _fit(sample: pd.DataFrame, rarity: np.ndarray) -> pd.DataFrame:
    sample = sample.sort_values("id")
    languages, labels = np.unique(sample["lang"].to_numpy(dtype=str), return_inverse=True)
    vectors = [_weighed(*np.frombuffer(c, dtype="<i4").reshape(2, -1), rarity) for c in sample["counts"]]
    apart = np.arange(len(labels)) % 5 == 4
    learn = np.flatnonzero(~apart)
    learn = np.random.default_rng(1).permutation(learn)
    weights = fit_weights([vectors[i] for i in learn], labels[learn], len(languages))
    scores = np.array([_scores(weights, vectors[i]) for i in np.flatnonzero(apart)]).reshape(-1, len(languages))
    weights /= fit_temperature(scores, labels[apart])
    return pd.DataFrame({"lang": languages, "weights": [w.astype("<f4").tobytes() for w in weights]})


def _predict(batches: Iterator[pa.RecordBatch], languages: list[str], weights: np.ndarray, rarity: np.ndarray, text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, chosen, scores = text_in(batch, text_column), [], []
        for text, counts in zip(texts, gram_counts(texts)):
            if languages and any(map(str.isalpha, text.as_py() or "")):
                chances = _chances(_scores(weights, _vector(counts, rarity)))
                chosen.append(languages[int(chances.argmax())])
                scores.append(float(chances.max()))
            else:
                chosen.append("und")
                scores.append(0.0)
        found = [batch.column(0), pa.array(chosen, pa.string()), pa.array(scores, pa.float64()), *batch.columns[2 - pa.types.is_struct(batch.column(1).type):]]
        yield pa.RecordBatch.from_arrays(found, names=["doc_id", "lang_pred", "score", "row"][:len(found)])


def identify_languages(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang", sample_rows: int = SAMPLE_ROWS, whole_rows: bool = False) -> DataFrame:
    """Predict the language of every text, learning from labelled rows where ``learn_from`` holds.

    Returns ``doc_id``, ``lang_pred`` (one of the learned labels) and ``score``, its
    probability.  Texts that are null or have no letter get ``und`` with score 0, as does
    every text if there is nothing to learn from.  The prediction uses the text alone.  The
    model is fitted on about ``sample_rows`` rows and some of every language, n-gram rarity is
    counted over all rows to learn from.  Of equally likely languages the first by name is
    taken.  With ``whole_rows`` each row of ``docs`` is returned too, as ``row``, so that
    selecting needs no join.
    """
    known = docs.where(learn_from & F.col(lang_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.col(lang_column).alias("lang"))
    found = known.select("text").mapInArrow(_count_texts, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts")).toPandas()
    rows = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}  # the model has a row per language too
    total = sum(rows.values())
    in_texts = np.zeros(FEATURES)
    in_texts[found["gram"].to_numpy(dtype=np.int64)] = found["texts"]
    rarity = np.log((1 + total) / (1 + in_texts)) + 0.1
    # The same share of every language, but about LEAST_ROWS rows of a rare one.
    most = int(min(1.0, sample_rows / max(total, 1)) * (1 << 20))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    chosen = drawn < most
    for lang, n in rows.items():
        if n * most < LEAST_ROWS << 20:
            chosen |= (F.col("lang") == lang) & (drawn < int(min(1.0, LEAST_ROWS / n) * (1 << 20)))
    sample = known.where(chosen).select(F.col("id").cast("string").alias("id"), "text", "lang").mapInArrow(_counted, "id string, counts binary, lang string")
    model = sample.groupBy().applyInPandas(lambda rows: _fit(rows, rarity), "lang string, weights binary").toPandas() if total else pd.DataFrame({"lang": [], "weights": []})
    weights = np.array([np.frombuffer(w, dtype="<f4") for w in model["weights"]], dtype=np.float64)
    languages = model["lang"].tolist()
    texts = texts_of(docs, id_column, text_column, whole_rows)
    row = f", row {texts.schema['row'].dataType.simpleString()}" if whole_rows else ""
    return texts.mapInArrow(lambda b: _predict(b, languages, weights, rarity, text_column), f"doc_id long, lang_pred string, score double{row}")
