"""Staged entity tables on plain Parquet, with incremental merges.

A table lives in one folder::

    <table>/data/<write id>/_part=<day>/part-*.parquet   data files, one folder per day
    <table>/keys/_write=<id>/_bucket=<n>/part-*.parquet  which keys those files hold, if the table has a key
    <table>/_commits/v=<n>/attempt=<id>/part-*.json      (partition, path) rows of version n

Version ``n`` of the table is the set of partition folders its commit lists, each with its
row count and newest batch runtime, so a refresh reads its cutoff and the table size from
the commit log instead of scanning the table.  A merge
rewrites only the day partitions it touches into a new write folder and commits a new
version pointing at them; every other partition keeps its files.  It finds those days in the
small table of keys instead of scanning the rows.  Nothing is deleted, so
a run stopped before its commit leaves the table exactly as it was, and readers of an
older version keep a consistent view.  The day column ``_day`` stays inside the files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstage.session import setting

DAY = "_day"
PART = "_part"
WHOLE = "__whole__"
COMMIT_SCHEMA = ("partition string, path string, tag bigint, run string, rows bigint, "
                 "max_runtime bigint, columns string, v int, attempt string")
RUNTIME = "_loader_batch_runtime"
#: Parts of a table of keys; a small batch reads only those that its keys fall into.
KEY_BUCKETS = 32


def _partition_value(day) -> str:
    return WHOLE if day is None else str(day)


def _same(key: Sequence[str]) -> Column:
    """The key columns equal those of the other side, named with two leading underscores."""
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in key])


def _hashed(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    hashed = rows.withColumn("k", F.xxhash64(*[F.col(c).cast("string") for c in key]))
    return hashed.withColumn("_bucket", F.expr(f"pmod(k, {KEY_BUCKETS})").cast("int"))


def many_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Let small writes use every core: they too may have a file for each of hundreds of days.

    Writes from several threads need it around all of them, as it changes the whole session."""
    return setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")


class EntityTable:
    """One staged table in ``root``, partitioned by the day of ``partition_by`` (or a
    single partition when None) and clustered on ``cluster_by`` within each partition.
    With ``key``, the days that hold given values of these columns are found quickly."""

    def __init__(self, spark: SparkSession, root: str, partition_by: str | None,
                 cluster_by: Sequence[str] = (), key: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by
        self.cluster_by = tuple(cluster_by)
        self.key = tuple(key)
        # The newest commit as last read or written by this object (one writer per table).
        self._cached: tuple[int, list] | None = None

    # -- reading -------------------------------------------------------------
    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _latest(self) -> tuple[int, list] | None:
        """The newest version number and its commit rows, read with one small job."""
        if self._cached is not None:
            return self._cached
        commits = self._commits()
        if commits is None:
            return None
        # Only the newest version's rows (one per day partition) reach the driver.
        top = commits.agg(F.max("v").alias("__top"))
        rows = commits.join(F.broadcast(top), F.col("v") == F.col("__top")).drop("__top").collect()
        if not rows:
            return None
        top = max(r["v"] for r in rows)
        self._cached = (top, [r.asDict() for r in rows if r["v"] == top])
        return self._cached

    def manifest(self) -> list[tuple[str, str]] | None:
        """``(partition, path)`` of the newest version, or None for a missing table.
        Its size is the number of day partitions, not of rows."""
        latest = self._latest()
        if latest is None:
            return None
        return [(r["partition"], r["path"]) for r in latest[1] if r["path"]]

    def stats(self) -> tuple[int, int | None] | None:
        """``(rows, newest batch runtime)`` of the newest version from its commit entries."""
        latest = self._latest()
        if latest is None:
            return None
        entries = [r for r in latest[1] if r["path"]]
        runtimes = [r["max_runtime"] for r in entries if r["max_runtime"] is not None]
        return sum(r["rows"] or 0 for r in entries), (max(runtimes) if runtimes else None)

    def version(self) -> int | None:
        latest = self._latest()
        return None if latest is None else latest[0]

    def exists(self) -> bool:
        return self.manifest() is not None

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame | None:
        """The newest version (optionally only some partitions), with ``_day``; None only for
        a missing table."""
        manifest = self.manifest()
        if manifest is None:
            return None
        paths = [p for part, p in manifest if partitions is None or part in partitions]
        schema = StructType.fromJson(json.loads(next(r["columns"] for r in self._latest()[1] if r["columns"])))
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    # -- writing -------------------------------------------------------------
    def _with_day(self, df: DataFrame) -> DataFrame:
        day = F.to_date(F.col(self.partition_by)) if self.partition_by else F.lit(None).cast("date")
        return df.withColumn(DAY, day) if DAY not in df.columns else df

    def _write(self, df: DataFrame) -> list[tuple]:
        """Write ``df`` (with ``_day``) by day, each file sorted by the cluster columns; returns ``(partition, folder, rows, newest runtime)`` of each partition
        written (the counts come from one pass over the new files' two columns)."""
        out = f"{self.root}/data/{uuid.uuid4().hex}"
        # Rebalancing splits a day held by very many rows over several tasks.
        laid = (df.withColumn(PART, F.coalesce(F.col(DAY).cast("string"), F.lit(WHOLE)))
                .hint("rebalance", F.col(PART)).sortWithinPartitions(PART, *self.cluster_by))
        with many_tasks(df.sparkSession):
            laid.write.partitionBy(PART).parquet(out)
        written = self.spark.read.schema(laid.schema).parquet(out)
        newest = F.max(RUNTIME) if RUNTIME in written.columns else F.lit(None).cast("bigint")
        stats = written.groupBy(PART).agg(F.count(F.lit(1)).alias("rows"), newest.alias("top")).collect()
        if self.key and stats:
            path = F.concat(F.lit(f"{out}/{PART}="), PART)
            (_hashed(written, self.key).select("k", "_bucket", path.alias("path")).distinct().repartition("_bucket")
             .sortWithinPartitions("_bucket", "k").write.partitionBy("_bucket").parquet(self._keys_of(out)))
        return sorted((str(r[PART]), f"{out}/{PART}={r[PART]}", r["rows"], r["top"]) for r in stats)

    def _keys_of(self, written: str) -> str:
        return f"{self.root}/keys/_write={written.rsplit('/', 1)[1]}"

    def partitions_with(self, rows: DataFrame, key: Sequence[str]) -> set[str]:
        """Partitions of the newest version that may hold a row with one of the keys in ``rows``."""
        live = {path: part for part, path in self.manifest() or []}
        if not live:
            return set()
        if tuple(key) == self.key:
            wanted = _hashed(rows, key).select("k", "_bucket").distinct()
            buckets = [r[0] for r in wanted.select("_bucket").distinct().collect()]
            folders = sorted({self._keys_of(path.rsplit("/", 1)[0]) for path in live})
            try:
                keys = (self.spark.read.option("basePath", f"{self.root}/keys")
                        .schema("k bigint, path string, _write string, _bucket int").parquet(*folders))
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":  # written before the table had a key
                    raise
            else:
                found = keys.where(F.col("_bucket").isin(buckets)).join(wanted, ["_bucket", "k"], "left_semi").select("path").distinct()
                return {live[r.path] for r in found.collect() if r.path in live}
        found = self.read().join(rows.select(*key).distinct().withColumnsRenamed({k: f"__{k}" for k in key}), _same(key), "left_semi")
        return {_partition_value(r[0]) for r in found.select(DAY).distinct().collect()}

    def rows_with(self, rows: DataFrame, key: Sequence[str]) -> DataFrame | None:
        """Stored rows whose key (NULLs equal) is among those of ``rows``, read from their days only."""
        if not self.exists():
            return None
        keys = rows.select(*key).distinct().withColumnsRenamed({k: f"__{k}" for k in key})
        return self.read(self.partitions_with(rows, key)).join(keys, _same(key), "left_semi")

    def _commit(self, entries: list[tuple], schema: StructType, tag: int | None = None, run: str | None = None) -> int:
        """Publish a version; what a stopped attempt left behind doesn't stand in the way."""
        version = (self.version() or 0) + 1
        rows = [(e[0], e[1], tag, run, e[2], e[3], None) for e in entries]
        rows.append((None, None, tag, run, None, None, schema.json()))
        names = ("partition", "path", "tag", "run", "rows", "max_runtime", "columns")
        commit = self.spark.createDataFrame(
            rows, "partition string, path string, tag bigint, run string, rows bigint, max_runtime bigint, columns string")
        commit.coalesce(1).write.json(f"{self.root}/_commits/v={version}/attempt={uuid.uuid4().hex}")
        self._cached = (version, [dict(zip(names, r), v=version) for r in rows])
        return version

    def _entries(self) -> list[tuple]:
        latest = self._latest()
        if latest is None:
            return []
        return [(r["partition"], r["path"], r["rows"], r["max_runtime"]) for r in latest[1] if r["path"]]

    def last_tag(self) -> int | None:
        """The tag of the newest version (None when untagged or missing)."""
        latest = self._latest()
        tags = [r["tag"] for r in latest[1] if r["tag"] is not None] if latest else []
        return max(tags) if tags else None

    def last_run(self) -> str | None:
        """The run id that wrote the newest version (None when unknown or missing)."""
        latest = self._latest()
        runs = [r["run"] for r in latest[1] if r["run"] is not None] if latest else []
        return max(runs) if runs else None

    def write_full(self, df: DataFrame, tag: int | None = None, run: str | None = None) -> int:
        """Replace the table's content with ``df`` (a new version; old files stay)."""
        df = self._with_day(df)
        return self._commit(self._write(df), df.schema, tag, run)

    def merge(self, batch: DataFrame, key: Sequence[str], stable: bool = False,
              tag: int | None = None, run: str | None = None) -> int:
        """Upsert ``batch``: target rows whose key equals (NULLs equal) a batch key are
        replaced by the batch rows, others are kept; nothing is deleted otherwise.

        Only the partitions holding a batch row or a replaced row are rewritten; a row
        whose day changed is removed from its old partition.  ``stable`` says ``batch``
        is already materialized (checkpointed); otherwise it is checkpointed here so that
        it is computed once.
        """
        manifest = self.manifest()
        batch = self._with_day(batch)
        if manifest is None:
            return self._commit(self._write(batch), batch.schema, tag, run)
        if not stable:
            batch = batch.checkpoint(eager=True)
        touched = {_partition_value(r[0]) for r in batch.select(DAY).distinct().collect()} | self.partitions_with(batch, key)
        kept_entries = [e for e in self._entries() if e[0] not in touched]
        rewrite_paths = [path for part, path in manifest if part in touched]
        new_rows = batch
        if rewrite_paths:
            old = self.spark.read.parquet(*rewrite_paths).select(*batch.columns)
            keys = batch.select(*key).distinct().withColumnsRenamed({k: f"__{k}" for k in key})
            # The keys are hashed, so that stored rows aren't sorted to be compared with them.
            new_rows = old.join(keys.hint("shuffle_hash"), _same(key), "left_anti").unionByName(batch)
        written = self._write(new_rows)
        return self._commit(kept_entries + written, batch.schema, tag, run)
