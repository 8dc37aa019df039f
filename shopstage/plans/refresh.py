"""Building and refreshing staged entity tables in a target folder.

An entity whose table is missing is loaded from all raw history.  Otherwise the cutoff
is the table's newest batch runtime minus the look-back (30 days); only raw rows loaded
at or after it are read (the filter reaches the Parquet scan), the entity is rebuilt from
them and merged into the table on its merge key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import astuple, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstage.config import StageConfig
from shopstage.operators.rates import RateTable
from shopstage.plans.entities import ENTITIES, Entity
from shopstage.session import shared_dir, side_by_side
from shopstage.sinks import EntityTable, many_tasks
from shopstage.sources.catalog import catalog_feed
from shopstage.sources.feeds import RUNTIME, incremental_scan, read_table, select_feed
from shopstage.sources.schemas import conform


def load_cutoff(target: DataFrame | None, lookback_ms: int) -> DataFrame:
    """One row ``(max_runtime, cutoff)`` of a staged table; both 0 when it is empty."""
    if target is None:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([(0, 0)], "max_runtime bigint, cutoff bigint")
    top = F.max(RUNTIME)
    return target.agg(
        F.coalesce(top, F.lit(0)).cast("bigint").alias("max_runtime"),
        F.when(top.isNull(), F.lit(0)).otherwise(top - F.lit(lookback_ms)).cast("bigint").alias("cutoff"))


def entity_table(spark: SparkSession, target_dir: str, entity: str | Entity) -> EntityTable:
    e = ENTITIES[entity] if isinstance(entity, str) else entity
    return EntityTable(spark, f"{target_dir.rstrip('/')}/{e.name}", e.partition_by, e.cluster_by, e.merge_key)


@dataclass
class RefreshResult:
    entity: str
    mode: str
    cutoff: int
    rows_read: int
    rows_written: int
    rows_in_target: int


def refresh_from_feed(feed: DataFrame, target_dir: str, entity: Entity, cfg: StageConfig,
                      rates: RateTable | None, resume: bool = False) -> RefreshResult:
    """Fully load or incrementally refresh the table of ``entity`` from its raw ``feed``.

    With ``resume``, a table whose newest version was committed by this same run id is
    left alone (mode 'done'): a run that stopped midway can simply be started again.
    """
    spark = feed.sparkSession
    shared_dir(spark)
    table = entity_table(spark, target_dir, entity)
    stats = table.stats()
    if resume and table.last_run() == cfg.run_id:
        return RefreshResult(entity.name, "done", 0, 0, 0, stats[0] if stats else 0)
    cutoff = None if stats is None else 0 if stats[1] is None else stats[1] - cfg.lookback_ms
    rows_read = incremental_scan(select_feed(feed, entity.feed, cfg.platform), cutoff).count()
    batch = entity.build(feed, rates if entity.uses_rates else None, cfg, cutoff)
    if cutoff is None:
        # The write materializes the batch once; its partition stats give the row count.
        table.write_full(batch, run=cfg.run_id)
        rows_written = table.stats()[0]
    else:
        batch = batch.checkpoint(eager=True)
        rows_written = batch.count()
        table.merge(batch, entity.merge_key, stable=True, run=cfg.run_id)
    return RefreshResult(entity.name, "full" if cutoff is None else "incremental", int(cutoff or 0), rows_read, rows_written, table.stats()[0])


def refresh_entity(spark: SparkSession, data_dir: str, target_dir: str, name: str,
                   cfg: StageConfig, rates: RateTable | None = None,
                   resume: bool = False) -> RefreshResult:
    """``refresh_from_feed`` for the feed table in ``data_dir``; its nested columns may be JSON text."""
    entity = ENTITIES[name]
    if entity.uses_rates and rates is None:
        rates = RateTable.load(spark, data_dir, cfg)
    feed = conform(read_table(spark, data_dir, entity.feed.table), entity.feed.table)
    return refresh_from_feed(feed, target_dir, entity, cfg, rates, resume)


REPORT_SCHEMA = ("entity string, mode string, cutoff bigint, rows_read bigint, "
                 "rows_written bigint, rows_in_target bigint")


def refresh_entities(spark: SparkSession, data_dir: str, target_dir: str,
                     names: Iterable[str] | None = None, cfg: StageConfig | None = None,
                     resume: bool = False) -> DataFrame:
    """Build or refresh the named entities (default all) in ``target_dir`` with one run id
    and clock, and report row counts per entity.  ``resume`` continues a stopped run of
    the same run id, skipping the entities it already committed."""
    cfg = cfg or StageConfig()
    if resume and cfg.run_id == StageConfig.run_id:
        raise ValueError("resuming needs the run id of the stopped run")
    names = list(names) if names is not None else list(ENTITIES)
    rates = RateTable.load(spark, data_dir, cfg)
    return _refresh_each(spark, lambda n: refresh_entity(spark, data_dir, target_dir, n, cfg, rates, resume), names)


def _refresh_each(spark: SparkSession, refresh: Callable[[str], RefreshResult], names: Iterable[str]) -> DataFrame:
    """Refresh the named tables, several at once, and report on them in order; a table named again is refreshed again afterwards."""
    shared_dir(spark)
    results, waiting = [], list(names)
    with many_tasks(spark):
        while waiting:
            turn = list(dict.fromkeys(waiting))
            results += side_by_side(spark, refresh, turn)
            for name in turn:
                waiting.remove(name)
    return _report(spark, results)


def _report(spark: SparkSession, results: list[RefreshResult]) -> DataFrame:
    return spark.createDataFrame([astuple(r) for r in results], REPORT_SCHEMA)


def refresh_catalog_entities(spark: SparkSession, target_dir: str, names: Iterable[str], cfg: StageConfig,
                             rates: DataFrame, schema: str | None = None,
                             layouts: Mapping[str, Mapping[str, object]] | None = None) -> DataFrame:
    """Load or refresh entities from a catalog in which each store's feed is a table of its own.

    Tables of ``schema`` (or ``catalog.schema``) are found by name, with ``cfg.platform``
    between store and feed; brand and store are taken from the name.  ``layouts`` replaces
    the ``merge_key``, ``partition_by`` or ``cluster_by`` of an entity.  An entity without
    raw tables gets an empty table with its columns.  Returns row counts per entity.
    """
    names, rate_table = list(names), RateTable(rates, cfg)
    feeds = {feed: catalog_feed(spark, feed, schema, cfg.platform) for feed in dict.fromkeys(ENTITIES[n].feed for n in names)}

    def refresh(name: str) -> RefreshResult:
        entity = replace(ENTITIES[name], **(layouts or {}).get(name, {}))
        return refresh_from_feed(feeds[entity.feed], target_dir, entity, cfg, rate_table)

    return _refresh_each(spark, refresh, names)


def rows_per_store(spark: SparkSession, target_dir: str) -> DataFrame:
    """``(entity, brand, store, rows)`` of the entity tables in ``target_dir``, names in lower case."""
    counts = []
    for name in ENTITIES:
        stored = entity_table(spark, target_dir, name).read()
        if stored is not None:
            counts.append(stored.groupBy(F.lower("brand").alias("brand"), F.lower("store").alias("store")).agg(F.count("*").alias("rows"))
                          .select(F.lit(name).alias("entity"), "brand", "store", "rows"))
    return reduce(DataFrame.union, counts)


def partition_layout(table: EntityTable) -> DataFrame:
    """``(partition_date, rows)`` per day partition of a written table."""
    return (table.read().groupBy(F.col("_day").alias("partition_date"))
            .agg(F.count(F.lit(1)).alias("rows")))
