"""Near-duplicate texts by a chosen-path similarity join on their word shingles.

Each text is known by the set of its word shingles and by ``COORDINATES`` minwise tokens of
that set.  A tree of the join splits texts level by level: at each node a few coordinates
are chosen by chance, and texts with the same minwise token there go on together.  Similar
texts share many tokens and meet in some node of some tree; others part after a few levels.
Independent trees are repeated until hardly any similar pair can be missed.

Equal sets are folded into one first.  Inside a node, every text is compared with the node's
smallest id, which settles the usual group of copies at once.  If texts of different groups
remain, they are compared exhaustively: in small nodes by a join of the node with itself, in
large ones, where many variants of one text can't be parted by more levels, block by block,
so that no task holds a whole node.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstage.llm.links import spanning_links
from shopstage.llm.text import mix, shingle_sets
from shopstage.operators.graph import link_components
from shopstage.session import stored

COORDINATES = 64
TREES = 16
#: Levels that every text descends before nodes are looked at.
LEVELS = 3
#: Nodes of more texts than this are compared in blocks.
SMALL_NODE = 32
#: Texts in a block.
BLOCK = 1024
#: Mean number of coordinates chosen at a node.  Pairs at the threshold of 0.8 then keep
#: more than one common child on average, so their shared path rarely dies out.
BRANCHES = 1.45
#: Pairs whose 128 one-bit minwise samples agree less often are not similar: at 0.8, 115
#: agree on average with a deviation of 3.4.
AGREEING_BITS = 98

_rng = np.random.default_rng(11)
_MULTIPLIERS = _rng.integers(1, 1 << 63, 128, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHOICES = _rng.integers(1, 1 << 63, COORDINATES, dtype=np.uint64)
_ROOTS = _rng.integers(1, 1 << 63, TREES, dtype=np.uint64)

_PROFILE = ("doc_id long, n_shingles long, set_high long, set_low long, bits_high long, bits_low long, "
            "nodes array<long>")


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The 128 minwise samples of a set."""
    low = np.full(128, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(low, (_MULTIPLIERS[:, None] * shingles[None, at:at + 4096]).min(axis=1), out=low)
    return mix(low)


def _first_nodes(tokens: np.ndarray) -> np.ndarray:
    """The nodes of all trees that a text reaches after ``LEVELS`` levels."""
    at = np.arange(TREES) * COORDINATES // TREES  # each root chooses one coordinate
    nodes = mix(_ROOTS + tokens[at])
    for _ in range(LEVELS - 1):
        chance = mix(nodes[:, None] ^ _CHOICES)
        row, at = np.nonzero(chance < np.uint64(int(BRANCHES / COORDINATES * 2.0**64)))
        nodes = mix(chance[row, at] + tokens[at])
    return np.unique(nodes)


def _profiles(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bits, nodes = [], [], [], []
        for shingles in shingle_sets(batch.column(1), length):
            sizes.append(len(shingles))
            keys.append((mix(shingles).sum(dtype=np.uint64), mix(shingles + np.uint64(1)).sum(dtype=np.uint64)))
            low = _minima(shingles)
            bits.append(np.packbits((low & np.uint64(1)).astype(bool)).view(np.int64))
            nodes.append(_first_nodes(low[:COORDINATES]).view(np.int64) if len(shingles) else np.empty(0, np.int64))
        if sizes:
            keys, bits = np.array(keys, dtype=np.uint64).view(np.int64), np.array(bits)
            ends = np.cumsum([0, *map(len, nodes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(bits[:, 0]),
                 pa.array(bits[:, 1]), pa.ListArray.from_arrays(ends, np.concatenate(nodes))],
                names=["doc_id", "n_shingles", "set_high", "set_low", "bits_high", "bits_low", "nodes"])


def _sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x.tobytes() for x in shingle_sets(batch.column(1), length)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs (a, b, set of a, set of b) that share ``percent`` of their union or more."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _shared_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of ``sets`` share, as a square matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for lo in range(0, int(common.sum()), 4096):  # a slice of the shingles at a time
        at = slice(*np.searchsorted(column, [lo, lo + 4096]))
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owner[at], column[at] - lo] = 1
        total += has @ has.T
    return total


def _compare_block(block: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that connect whatever is connected among the texts of a block.

    Compares all of them exactly, but returns few links for each text."""
    ids = np.asarray(block.column("id"))
    sets = [np.frombuffer(x, dtype=np.uint64) for x in block.column("shingles").to_pylist()]
    sizes, both = np.array([len(x) for x in sets]), _shared_sizes(sets)
    linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
    found = spanning_links(ids, ids, linked)
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts linked by a shingle similarity of ``percent`` or more, directly or in steps.

    Returns one row per text: ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (smallest id of its group) and ``kept`` (true for that smallest one).  A text with fewer
    words than a shingle has its whole word sequence as its one shingle; null, empty and
    blank texts have none and stay alone.  Other columns of ``docs`` are not used.  Ids are
    whole numbers, not null.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    profiles = stored(texts.mapInArrow(lambda b: _profiles(b, shingle_words), _PROFILE), "set-profiles")
    distinct = profiles.where("n_shingles > 0").groupBy("set_high", "set_low").agg(
        F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("bits_high", "bits_low", "nodes")))
    placed = distinct.select(F.explode("nodes").alias("node"), "id", "bits_high", "bits_low")
    hubs = placed.groupBy("node").agg(F.min(F.struct("id", "bits_high", "bits_low")).alias("hub"), F.count("*").alias("size"))
    shared = stored(placed.join(hubs.where("size > 1"), "node"), "set-nodes")
    sets = stored(texts.join(shared.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                  .mapInArrow(lambda b: _sets(b, shingle_words), "id long, shingles binary"), "sets")

    def alike(a: str, b: str) -> str:
        return (f"bit_count({a}.bits_high ^ {b}.bits_high) + bit_count({a}.bits_low ^ {b}.bits_low) <= {128 - AGREEING_BITS}")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (pairs.distinct().join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
                .select("a", "b", "set_a", "set_b").mapInArrow(lambda b: _confirm(b, percent), "a long, b long"))

    member = shared.alias("member")
    links = stored(confirmed(member.where("hub.id < id").where(alike("hub", "member")).selectExpr("hub.id as a", "id as b")), "set-links")
    groups = link_components(links)

    # nodes that still hold texts of several groups
    labelled = (shared.join(groups.withColumnRenamed("node", "id"), "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    mixed = labelled.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = stored(labelled.join(mixed, "node", "left_semi").drop("hub"), "set-rest")
    small, large = rest.where(F.col("size") <= SMALL_NODE), rest.where(F.col("size") > SMALL_NODE)
    across = small.alias("x").join(small.alias("y"), F.expr(f"x.node = y.node AND x.id < y.id AND x.component <> y.component AND {alike('x', 'y')}"))
    blocks = F.expr(f"int(ceil(size / {BLOCK}))")
    block = F.pmod(F.xxhash64("id"), blocks)
    in_blocks = (large.select("node", "id", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
                 .select("node", "id", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
                 .join(sets, "id").groupBy("node", "first", "second")
                 .applyInArrow(lambda t: _compare_block(t, percent), "a long, b long"))
    more = stored(confirmed(across.selectExpr("x.id as a", "y.id as b")).union(in_blocks), "set-links")
    if not more.isEmpty():
        groups = link_components(links.union(more))

    by_set = (distinct.select("set_high", "set_low", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("set_high", "set_low", F.coalesce("component", "id").alias("group")))
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id"))
    return (profiles.join(by_set, ["set_high", "set_low"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))
