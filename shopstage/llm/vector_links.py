"""Near-duplicate vectors by product quantisation.

Vectors are scaled to length 1 and kept in inverted lists of their nearest coarse centre,
each with short codes of its residual in a few subspaces.  A query visits every list that can
hold a vector within reach, is compared with what the codes there stand for, and with the
remaining candidates by exact cosine.  Both cuts use bounds that hold for every vector (the
plane between two centres, the error of a vector's code), so they lose no link.  Vectors
spread over many dimensions visit most lists, and the work then grows with their square.
Two lists meet once: vectors of the one visit the other, and links count for both sides.

Neighbouring lists are packed into blocks that are written once.  Tasks read the blocks that
they pair from there, so disk and memory grow no faster than the vectors, whatever they visit.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from shopstage.llm.links import spanning_links
from shopstage.llm.vectors import matrix, usable, whole_vector
from shopstage.operators.graph import link_components
from shopstage.session import stored

#: Vectors that centres and codebooks are fitted on, about.
SAMPLE_ROWS = 16384
SUBSPACES, CODES = 8, 256
#: Vectors in a list, about, until there are ``MOST_LISTS`` lists; then lists grow.
LIST_ROWS, MOST_LISTS = 256, 2048
#: Vectors in a block, about; a task holds two blocks at a time.
BLOCK_ROWS = 2048


def _centres(rows: np.ndarray, count: int, passes: int = 8) -> np.ndarray:
    """K-means centres from a fixed start."""
    centres = rows[np.random.default_rng(3).permutation(len(rows))[:count]].copy()
    for _ in range(passes):
        near = _nearest(rows, centres)
        size = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, rows[:, d], len(centres)) for d in range(rows.shape[1])], axis=1)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of rows to centres."""
    return np.maximum((rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1), 0)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each row."""
    return np.concatenate([_distances(rows[at:at + 1024], centres).argmin(axis=1) for at in range(0, len(rows), 1024)])


class Quantiser:
    def __init__(self, sample: np.ndarray, lists: int):
        self.lists = _centres(sample, lists)
        residual = sample - self.lists[_nearest(sample, self.lists)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [_centres(residual[:, p], CODES) for p in self.parts]

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(list, codes, distance between the vector and what its code stands for)."""
        near = _nearest(rows, self.lists)
        residual = rows - self.lists[near]
        codes = np.stack([_nearest(residual[:, p], b) for p, b in zip(self.parts, self.books)], axis=1)
        error = sum(((residual[:, p] - b[codes[:, i]])**2).sum(axis=1) for i, (p, b) in enumerate(zip(self.parts, self.books)))
        return near, codes.astype(np.uint8), np.sqrt(error)

    def visits(self, rows: np.ndarray, near: np.ndarray, lists: np.ndarray, reach: float) -> np.ndarray:
        """Whether each of ``lists``, no earlier than a row's own list, can hold a vector within ``reach`` of the row."""
        own, at = np.unique(near, return_inverse=True)
        apart = np.sqrt(_distances(self.lists[own], self.lists[lists]))[at]
        further = _distances(rows, self.lists[lists]) - ((rows - self.lists[near])**2).sum(axis=1)[:, None]
        return (near[:, None] <= lists) & (further <= 2 * reach * apart + 1e-9)

    def decoded(self, near: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """What the codes of vectors in the lists ``near`` stand for."""
        rows = self.lists[near]
        for i, (part, book) in enumerate(zip(self.parts, self.books)):
            rows[:, part] += book[codes[:, i]]
        return rows


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows other than zero, scaled to length 1."""
    rows = rows / np.abs(rows).max(axis=1)[:, None]  # dividing by the biggest first keeps squares finite
    return rows / np.sqrt((rows**2).sum(axis=1))[:, None] + 0.0


def _identify(batches):
    """Vectors other than zero with a digest that is the same for those of one direction."""
    for batch in batches:
        if len(batch):
            rows = matrix(pa.chunked_array([batch.column(1)])).astype(np.float64)
            some = np.abs(rows).max(axis=1) > 0
            digests = [hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in _unit(rows[some])]
            batch = batch.filter(pa.array(some))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), batch.column(1)], names=["id", "digest", "vector"])


PLACED = "id long, vector {}, copies long, list int, codes binary, error double"


def _place(batches, quantiser: Quantiser):
    for batch in batches:
        if len(batch):
            near, codes, error = quantiser.encode(_unit(matrix(pa.chunked_array([batch.column(1)])).astype(np.float64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32)), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                                             names=["id", "vector", "copies", "list", "codes", "error"])


#: A block: its first and last list, and the columns of its vectors as packed numbers.
BLOCK = {"first": "int", "last": "int", "single": "boolean", "ids": "binary", "vectors": "binary", "copies": "binary", "lists": "binary", "codes": "binary", "errors": "binary"}


def _pack(batches):
    """Blocks of consecutive vectors, which come by list."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            some = batch.slice(at, BLOCK_ROWS)
            ids, copies, lists, errors = (some.column(n).to_numpy() for n in ("id", "copies", "list", "error"))
            rows = matrix(pa.chunked_array([some.column("vector")]))
            packed = [int(lists[0]), int(lists[-1]), rows.dtype == np.float32, ids.tobytes(), rows.tobytes(), copies.tobytes(), lists.tobytes(),
                      b"".join(some.column("codes").to_pylist()), errors.tobytes()]
            yield pa.RecordBatch.from_pylist([dict(zip(BLOCK, packed))], pa.schema(
                [(n, {"int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}[kind]) for n, kind in BLOCK.items()]))


class Block:
    def __init__(self, row: dict, side: str):
        column = lambda name, kind: np.frombuffer(row[f"{side}_{name}"], dtype=kind)
        self.ids, self.copies, self.lists, self.errors = column("ids", np.int64), column("copies", np.int64), column("lists", np.int32), column("errors", np.float64)
        vectors = column("vectors", np.float32 if row[f"{side}_single"] else np.float64)
        self.rows = _unit(vectors.reshape(len(self.ids), -1).astype(np.float64))
        self.codes = column("codes", np.uint8).reshape(len(self.ids), -1)


def _compare(queries: Block, members: Block, quantiser: Quantiser, least: float) -> tuple[list, list]:
    """Links that connect what is linked, and ``(id, number of links)``, between two blocks."""
    reach = np.sqrt(2 - 2 * least)
    lists, list_of = np.unique(members.lists, return_inverse=True)
    visits = quantiser.visits(queries.rows, queries.lists, lists, reach)
    asking, there = np.flatnonzero(visits.any(axis=1)), np.flatnonzero(visits.any(axis=0)[list_of])
    decoded = quantiser.decoded(members.lists[there], members.codes[there])
    # |q - m| <= d for q of length 1 means q.m >= (1 + |m|^2 - d^2) / 2; the last term covers rounding
    within = (1 + (decoded**2).sum(axis=1) - (reach + members.errors[there] + 1e-4)**2) / 2 - 1e-5
    near = queries.rows[asking].astype(np.float32) @ decoded.astype(np.float32).T >= within.astype(np.float32)
    near, found = np.flatnonzero(near), []
    for at in range(0, len(near), 1 << 16):
        q, m = np.divmod(near[at:at + (1 << 16)], len(there))
        q, m = asking[q], there[m]
        linked = ((queries.rows[q] * members.rows[m]).sum(axis=1) >= least) & visits[q, list_of[m]] & (queries.ids[q] != members.ids[m])
        found.append((q[linked], m[linked]))
    if not sum(len(q) for q, _ in found):
        return [], []
    q, m = (np.concatenate(side) for side in zip(*found))
    asked = np.bincount(q, members.copies[m], len(queries.ids))
    visited = np.bincount(m, np.where(queries.lists[q] != members.lists[m], queries.copies[q], 0), len(members.ids))
    (some, row), (others, column) = (np.unique(side, return_inverse=True) for side in (q, m))
    linked = np.zeros((len(some), len(others)), dtype=bool)
    linked[row, column] = True
    return (spanning_links(queries.ids[some], members.ids[others], linked),
            [(int(ids[i]), int(n[i])) for ids, n in ((queries.ids, asked), (members.ids, visited)) for i in np.flatnonzero(n)])


def _compare_pairs(batches, quantiser: Quantiser, least: float):
    for batch in batches:
        for at in range(len(batch)):
            row = batch.slice(at, 1).to_pylist()[0]
            links, counts = _compare(Block(row, "query"), Block(row, "member"), quantiser, least)
            rows = [(a, b, None) for a, b in links] + [(a, None, n) for a, n in counts]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["a", "b", "links"])


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of ``least_cosine`` or more and group them.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable through links) and ``kept`` (true for that
    smallest one).  Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing.  Equal vectors are compared once and counted with their number, also
    those of a repeated id, which has a row for each of its rows.
    """
    kind = "array<float>" if vectors.schema[vector_column].dataType == ArrayType(FloatType()) else "array<double>"
    known = usable(vectors, id_column, vector_column, kind).mapInArrow(_identify, f"id long, digest binary, vector {kind}")
    same = stored(known.groupBy("digest").agg(F.min("id").alias("id"), F.min("vector").alias("vector"), F.count("*").alias("copies")), "distinct-vectors")
    total = same.count()
    if not total:
        return vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                              F.col(id_column).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    share = int(min(1.0, SAMPLE_ROWS / total) * (1 << 20)) + 1
    sample = same.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share).orderBy("id").select("vector").toPandas()
    sample = sample if len(sample) else same.limit(1).select("vector").toPandas()
    quantiser = Quantiser(_unit(np.array(sample["vector"].tolist(), dtype=np.float64)), min(MOST_LISTS, max(1, total // LIST_ROWS)))

    placed = same.select("id", "vector", "copies").mapInArrow(lambda b: _place(b, quantiser), PLACED.format(kind))
    by_list = placed.repartitionByRange(-(-total // BLOCK_ROWS), "list", "id").sortWithinPartitions("list", "id")
    blocks = stored(by_list.mapInArrow(_pack, ", ".join(f"{n} {t}" for n, t in BLOCK.items())), "vector-blocks")
    side = lambda name: blocks.select([F.col(n).alias(f"{name}_{n}") for n in BLOCK])
    # this join reads the blocks again for each task instead of shuffling a copy for each pair
    pairs = side("query").join(side("member").hint("shuffle_replicate_nl"), F.col("query_first") <= F.col("member_last"))
    found = stored(pairs.mapInArrow(lambda b: _compare_pairs(b, quantiser, least_cosine), "a long, b long, links long"), "vector-links")

    components = link_components(found.where("b IS NOT NULL").select("a", "b"))
    counts = found.where("links IS NOT NULL").groupBy(F.col("a").alias("same_id")).agg(F.sum("links").alias("others"))
    by_digest = same.select("digest", F.col("id").alias("same_id"), "copies").join(counts, "same_id", "left").join(
        components.withColumnRenamed("node", "same_id"), "same_id", "left")
    linked = known.select("id", "digest").join(by_digest, "digest").select("id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                                                           F.coalesce("component", "same_id").alias("component_id"))
    vector = F.col(vector_column).cast("array<double>")
    fit = F.coalesce(whole_vector(vector) & F.exists(vector, lambda x: x != 0), F.lit(False))
    alone = vectors.where(~fit).select(F.col(id_column).cast("long").alias("id"))
    return (linked.unionByName(alone, allowMissingColumns=True)
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
