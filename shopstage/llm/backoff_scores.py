"""Language-model scores of texts by stupid backoff, from n-gram counts of the whole corpus.

A word is scored by how often it follows the words before it.  If the longest n-gram is too
rare, the next shorter one counts, times ``backoff``.  Texts are dealt into blocks; a block
lists each of its n-grams once with its own count, the count tables, partitioned by hash,
add the counts of all blocks and answer each block, and the block sums the scores of its
texts.  So what moves is one entry per n-gram and block, however common the n-gram.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstage.llm.text import mix, run_hashes, text_slices, word_hashes

#: Texts in a block, about.
BLOCK_TEXTS = 2048
#: Bits kept of an n-gram's hash.  Among ten billion different n-grams of the corpus, about
#: two in a million share theirs with another one.
HASH_BITS = 52
#: The entry under which all words of the corpus are counted.
ALL_WORDS = np.uint64(0)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte, highest bytes last, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(7, -1)
    values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    values[:, :7] = planes.T
    return values.view("<u8").ravel()


def _grams(texts: pa.ChunkedArray, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """(hashes of the n-grams of each length that end at each word, 0 where the text is
    too short for one; position of each word in its text; number of words of each text)."""
    words, sizes = [], []
    for _, data, offsets in text_slices(texts.combine_chunks()):
        found, first = word_hashes(data, offsets)
        words.append(found)
        sizes.append(np.diff(first))
    words, sizes = np.concatenate([*words, np.empty(0, np.uint64)]), np.concatenate([*sizes, np.empty(0, np.int64)]).astype(np.int64)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = []
    for n in range(1, order + 1):
        ending = np.zeros(len(words), dtype=np.uint64)
        ending[n - 1:] = (mix(run_hashes(words, n) + np.uint64(n)) >> np.uint64(64 - HASH_BITS)) | np.uint64(1)
        ending[place < n - 1] = 0
        grams.append(ending)
    return grams, place, sizes


def _list_grams(block: pa.Table, order: int, tables: int) -> pa.Table:
    grams, place, _ = _grams(block.column("text"), order)
    every = np.concatenate(grams)
    found, counts = np.unique(every[every > 0], return_counts=True)
    found, counts = np.concatenate(([ALL_WORDS], found)), np.concatenate(([len(place)], counts))
    edges = np.searchsorted(found, (np.arange(tables + 1) * (2**HASH_BITS / tables)).astype(np.uint64))
    parts = [slice(lo, hi) for lo, hi in zip(edges[:-1], edges[1:])]
    key = block.column("block")[0].as_py()
    return pa.table({"table": pa.array(range(tables), pa.int64()), "block": pa.array([key] * tables, pa.int64()),
                     "grams": pa.array([_pack(np.diff(found[p], prepend=ALL_WORDS)) for p in parts], pa.binary()),
                     "counts": pa.array([_pack(counts[p]) for p in parts], pa.binary())})


def _add_counts(lists: pa.Table) -> pa.Table:
    grams = [np.cumsum(_unpack(g), dtype=np.uint64) for g in lists.column("grams").to_pylist()]
    counts = np.concatenate([_unpack(c) for c in lists.column("counts").to_pylist()])
    _, at = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(at, counts)[at].astype(np.uint64) if len(at) else counts
    ends = np.cumsum([len(g) for g in grams])
    return pa.table({"table": lists.column("table"), "block": lists.column("block"),
                     "totals": pa.array([_pack(x) for x in np.split(total, ends[:-1])], pa.binary())})


def _score(block: pa.Table, answers: pa.Table, order: int, backoff: float, least: int) -> pa.Table:
    grams, place, sizes = _grams(block.column("text"), order)
    every = np.concatenate(grams)
    _, at = np.unique(np.concatenate(([ALL_WORDS], every)), return_inverse=True)
    totals = np.concatenate([_unpack(t) for t in answers.sort_by("table").column("totals").to_pylist()]).astype(float)
    counts = totals[at[1:]].reshape(order, -1)
    score = np.log(counts[0] / totals[0])
    for n in range(1, order):
        before = np.concatenate(([1.0], counts[n - 1][:-1]))
        seen = (place >= n) & (counts[n] >= least)
        score = np.where(seen, np.log(counts[n] / before), np.where(place >= n, score + np.log(backoff), score))
    sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), score, len(sizes))
    mean = pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)
    return pa.table({"doc_id": block.column("doc_id"), "n_words": pa.array(sizes), "log_score": pa.array(sums), "mean_log_score": mean})


def backoff_scores(docs: DataFrame, order: int = 3, backoff: float = 0.4, least_count: int = 2,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text against the n-gram counts of all texts.

    Returns ``doc_id``, ``n_words``, ``log_score`` (sum of the natural logarithms of the
    words' scores) and ``mean_log_score`` per word.  N-grams of two or more words seen fewer
    than ``least_count`` times in the corpus are taken as unseen; otherwise a text would
    vouch for itself.  Texts that are null or have no words score 0 with a null mean.
    """
    blocks = max(1, -(-docs.count() // BLOCK_TEXTS))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                        F.pmod(F.xxhash64(id_column), F.lit(blocks)).alias("block")).repartition(blocks, "block")
    lists = texts.groupBy("block").applyInArrow(lambda t: _list_grams(t, order, blocks), "table long, block long, grams binary, counts binary")
    answers = lists.groupBy("table").applyInArrow(_add_counts, "table long, block long, totals binary")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda t, a: _score(t, a, order, backoff, least_count), "doc_id long, n_words long, log_score double, mean_log_score double")
