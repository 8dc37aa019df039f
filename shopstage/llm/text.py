"""Vectorised words and word shingles of Arrow string columns.

Words are the runs between ASCII white space, with A-Z in lower case.  A word is known
by a 64-bit hash; the hash of a run of words mixes the hashes of its words in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are worked on in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of whole texts as (first row, UTF-8 bytes, offsets); null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, side="right")) - 1)
        yield lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def texts_of(docs: DataFrame, id_column: str, text_column: str, whole_rows: bool = False) -> DataFrame:
    """``doc_id`` and ``text``; with ``whole_rows`` the row of ``docs`` as ``row`` instead of the text."""
    second = F.struct(*(docs[c] for c in docs.columns)).alias("row") if whole_rows else F.col(text_column).cast("string").alias("text")
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), second)


def text_in(batch: pa.RecordBatch, text_column: str) -> pa.Array:
    """The texts of a batch of ``texts_of``."""
    second = batch.column(1)
    return second.field(text_column).cast(pa.large_string()) if pa.types.is_struct(second.type) else second


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, first word of each text and the number of words)."""
    n = len(data)
    if not n:
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    space = _SPACE[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(~space & (np.concatenate(([True], space[:-1])) | cut[:-1]))
    ends = np.flatnonzero(~space & (np.concatenate((space[1:], [True])) | cut[1:])) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * _power(_BASE, n), dtype=np.uint64, out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * _power(_INVERSE, n)[starts] + (ends - starts).astype(np.uint64))
    return words, np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, the first run first."""
    n = max(0, len(words) - length + 1)
    runs = words[:n]
    for k in range(1, length):
        runs = mix(runs * np.uint64(_BASE) + words[k:k + n])
    return runs


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted set of word shingles of each text.

    A text with fewer words than ``length`` has its whole sequence as the one shingle, a
    text without words an empty set.
    """
    for _, data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets)
        runs = run_hashes(words, length)
        for lo, hi in zip(first[:-1], first[1:]):
            if hi - lo >= length:
                yield np.unique(runs[lo:hi - length + 1])
            else:
                yield run_hashes(words[lo:hi], hi - lo) if hi > lo else words[:0]
