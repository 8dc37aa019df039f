"""Stored tables keep their order in files, survive a stopped commit and may be empty."""

import datetime
import os

import pytest

from shopstage.plans.analytics.stock import inventory_daily_snapshot
from shopstage.plans.refresh import refresh_entities
from shopstage.session import fresh_dir
from shopstage.sinks import EntityTable
from shopstage.streaming.delivery_status import stream_delivery_status
from shopstage.streaming.hourly_orders import stream_hourly_new_orders

SCHEMA = "id long, line long, created_at timestamp_ntz"


def _rows(n):
    start = datetime.datetime(2024, 1, 1)
    return [((i * 7919) % n, i % 3, start + datetime.timedelta(hours=i % 72)) for i in range(n)]


def test_files_are_sorted_by_the_cluster_columns(spark):
    table = EntityTable(spark, fresh_dir(spark, "test-sorted"), "created_at", ("id", "line"))
    table.write_full(spark.createDataFrame(_rows(500), SCHEMA).repartition(6))
    assert table.read().count() == 500 and len(table.manifest()) == 3
    for file in table.read().inputFiles():
        rows = [(r.id, r.line) for r in spark.read.parquet(file).collect()]
        assert rows == sorted(rows)


def test_a_stopped_commit_does_not_block_the_table(spark):
    root = fresh_dir(spark, "test-stopped-commit")
    os.makedirs(f"{root.removeprefix('file://')}/_commits/v=1/attempt=stopped/_temporary")
    table = EntityTable(spark, root, "created_at", ("id",))
    assert table.write_full(spark.createDataFrame(_rows(10), SCHEMA)) == 1
    assert EntityTable(spark, root, "created_at", ("id",)).read().count() == 10


def test_an_empty_table_keeps_its_columns(spark):
    root = fresh_dir(spark, "test-empty")
    EntityTable(spark, root, "created_at", ("id",)).write_full(spark.createDataFrame([], SCHEMA))
    table = EntityTable(spark, root, "created_at", ("id",))
    assert table.read().columns == ["id", "line", "created_at", "_day"] and table.read().count() == 0
    table.merge(spark.createDataFrame(_rows(5), SCHEMA), ["id", "line"])
    assert table.read().count() == 5


def test_a_merge_reads_only_the_days_of_its_keys(spark):
    root = fresh_dir(spark, "test-keys")
    table = EntityTable(spark, root, "created_at", ("id",), ("id", "line"))
    table.write_full(spark.createDataFrame([*_rows(500), (None, 1, None)], SCHEMA))
    rows = spark.createDataFrame([_rows(500)[30], (None, 1, None), (-5, 0, None)], SCHEMA)
    assert table.partitions_with(rows, ("id", "line")) == {"2024-01-02", "__whole__"}
    assert {"/_part=2024-01-02/" in f or "/_part=__whole__/" in f for f in table.rows_with(rows, ("id", "line")).inputFiles()} == {True}
    assert table.rows_with(rows, ("id", "line")).count() == 2
    moved = spark.createDataFrame([(*_rows(500)[30][:2], datetime.datetime(2024, 2, 1))], SCHEMA)
    before = dict(table.manifest())
    table.merge(moved, ("id", "line"))
    after = dict(EntityTable(spark, root, "created_at", ("id",)).manifest())
    assert {day for day in after if after[day] != before.get(day)} == {"2024-01-02", "2024-02-01"}
    assert table.partitions_with(moved, ("id", "line")) == {"2024-02-01"}
    # Tables written before they had a key are scanned instead.
    old = EntityTable(spark, fresh_dir(spark, "test-no-keys"), "created_at")
    old.write_full(spark.createDataFrame(_rows(100), SCHEMA))
    keyed = EntityTable(spark, old.root, "created_at", (), ("id",))
    assert keyed.partitions_with(spark.createDataFrame(_rows(100)[:1], SCHEMA), ("id",)) == {"2024-01-01"}


def test_streams_read_folders_of_part_files_in_steps(spark, sf001):
    folder = fresh_dir(spark, "test-parts")
    for feed in ("order_feed", "fulfillment_event_feed"):
        spark.read.parquet(f"{sf001}/{feed}.parquet").repartition(4).write.parquet(f"{folder}/{feed}.parquet")
    for stream in (stream_hourly_new_orders, stream_delivery_status):
        one, parts = stream(spark, sf001), stream(spark, folder, max_files_per_trigger=2)
        assert one.count() > 0 and one.exceptAll(parts).isEmpty() and parts.exceptAll(one).isEmpty()


def test_snapshots_end_at_the_given_day(spark):
    days = [datetime.datetime(2025, 7, 1), datetime.datetime(2025, 7, 6)]
    levels = spark.createDataFrame([("b_s_storefront_inventory_levels", 1, 1, k, d, k, k) for k, d in enumerate(days)],
                                   "source_table string, inventory_item_id long, location_id long, available long, "
                                   "updated_at timestamp_ntz, _loader_batch_runtime long, _loader_batch_id long")
    found = inventory_daily_snapshot(levels, datetime.date(2025, 7, 2)).collect()
    assert sorted(str(r.snapshot_date) for r in found) == ["2025-07-01", "2025-07-02"]


def test_resuming_needs_a_run_id(spark, sf0001):
    with pytest.raises(ValueError):
        refresh_entities(spark, sf0001, fresh_dir(spark, "test-resume-id"), ["orders"], resume=True)
