"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are integers per dimension ("term").  The candidates of a range are ordered so that
similar ones lie together and are cut into blocks, each with its forward index and the
largest and smallest value of every term.  For a query, these give the most that a block can
score.  Blocks are scored from the highest bound down until the bound falls below the k-th
best score found so far; nothing that could still enter the result is skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstage.llm.vectors import matrix, usable

#: Candidates in a range, queries in a group, about; both are held by one task.
RANGE_ROWS, QUERY_ROWS = 8192, 2048
BLOCK_ROWS = 64


def search_range(queries: tuple[np.ndarray, np.ndarray], range_: tuple[np.ndarray, np.ndarray], k: int) -> list[tuple[int, int, int]]:
    """(query id, candidate id, score) of the best ``k`` candidates of the range."""
    query_ids, query_rows = queries
    ids, rows = range_
    guides = rows[np.argsort(ids)[:: max(1, len(ids) // 64)]]
    order = np.lexsort((ids, (rows @ guides.T).argmax(axis=1)))
    ids, rows = ids[order], rows[order]
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    most, least = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(query_rows, 0) @ most.T + np.minimum(query_rows, 0) @ least.T
    found = []
    for query, row, bound in zip(query_ids, query_rows, bounds):
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[block] < best[-1]:
                break
            at = slice(starts[block], starts[block] + BLOCK_ROWS)
            scores = rows[at] @ row
            keep = (ids[at] != query) & (scores >= (best[-1] if len(best) == k else -np.inf))
            if keep.any():
                best_ids, best = np.concatenate((best_ids, ids[at][keep])), np.concatenate((best, scores[keep]))
                top = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[top], best[top]
        found.extend((int(query), int(i), int(s)) for i, s in zip(best_ids, best))
    return found


def _search(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    sides = []
    for table in (queries, candidates):
        if len(table):  # repeated rows of an id share a group and count once
            ids, first = np.unique(np.asarray(table.column("id")), return_index=True)
            sides.append((ids, matrix(table.column("vector"))[first]))
    found = search_range(*sides, k) if len(sides) == 2 else []
    names = ("query_id", "vec_id", "score")
    return pa.table({n: pa.array([row[i] for row in found], pa.int64()) for i, n in enumerate(names)})


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` best other vectors of each query row.

    A component x counts as floor(``scale`` * x); the score is the integer inner product,
    exact below 2 ** 53.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller id.  Vectors that are null, empty or hold null or non-finite
    components take no part.  All vectors have the same length.  Rows with the same id are
    copies and count once, as queries and as candidates; an empty table gives no rows.
    """
    whole = usable(vectors, id_column, vector_column).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    asked = usable(vectors.where(is_query), id_column, vector_column).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    ranges, groups = max(1, -(-whole.count() // RANGE_ROWS)), max(1, -(-asked.count() // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    candidates = whole.select("id", "vector", deal(ranges).alias("range"), every(groups).alias("group"))
    queries = asked.select("id", "vector", deal(groups).alias("group"), every(ranges).alias("range"))
    found = queries.groupBy("range", "group").cogroup(candidates.groupBy("range", "group")).applyInArrow(
        lambda q, c: _search(q, c, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
