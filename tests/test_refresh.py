"""Entity tables: full load, merge semantics, moved partitions and repeated refreshes."""

import datetime as dt
import threading

from compare import assert_same_frames, rows_of
from shopstage import jobs
from shopstage.config import StageConfig
from shopstage.plans import refresh
from shopstage.plans.refresh import RefreshResult, entity_table, refresh_entities
from shopstage.session import fresh_dir
from shopstage.sinks import EntityTable


def _rows(spark, data):
    return spark.createDataFrame(data, "id string, k2 string, created_at timestamp_ntz, v bigint")


def test_merge_replaces_matching_keys_and_keeps_others(spark):
    t = EntityTable(spark, fresh_dir(spark, "test-merge"), "created_at", ("id",))
    d1, d2, d3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    t.write_full(_rows(spark, [("1", "a", d1, 1), ("2", "a", d1, 2), ("3", None, d2, 3), ("4", "x", None, 4)]))
    # key 1 moves to day 3, key (3, NULL) is replaced with NULLs equal, key 5 is new
    t.merge(_rows(spark, [("1", "a", d3, 10), ("3", None, d2, 30), ("5", "b", d3, 50)]), ["id", "k2"])
    got = sorted(rows_of(t.read().select("id", "k2", "v", "_day")), key=lambda r: r[0])
    assert got == [("1", "a", 10, "2024-01-03"), ("2", "a", 2, "2024-01-01"),
                   ("3", None, 30, "2024-01-02"), ("4", "x", 4, None), ("5", "b", 50, "2024-01-03")]
    assert t.version() == 2
    # the untouched partition (NULL day) still points at its first files
    manifest = dict(t.manifest())
    assert len(manifest) == 4


def test_merge_sorts_no_stored_rows_to_find_replaced_ones(spark, capsys, monkeypatch):
    t, day = EntityTable(spark, fresh_dir(spark, "test-merge-plan"), "created_at", ("id",)), dt.datetime(2024, 1, 1)
    t.write_full(_rows(spark, [("1", "a", day, 1), ("2", None, day, 2)]))
    write = t._write
    monkeypatch.setattr(t, "_write", lambda df: df.explain() or write(df))
    t.merge(_rows(spark, [("2", None, day, 20)]), ["id", "k2"])
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan
    assert sorted(r.v for r in t.read().collect()) == [1, 20]


def test_refresh_twice_is_stable(spark, sf001):
    target = fresh_dir(spark, "test-refresh")
    names = ["orders", "order_line_taxes", "refund_transactions", "inventory_levels"]
    first = {r.entity: r for r in refresh_entities(spark, sf001, target, names).collect()}
    for r in first.values():
        assert r.mode == "full" and r.cutoff == 0 and r.rows_written == r.rows_in_target
    tops = {n: entity_table(spark, target, n).read().agg({"_loader_batch_runtime": "max"}).first()[0]
            for n in names}
    second = {r.entity: r for r in refresh_entities(spark, sf001, target, names).collect()}
    for name in names:
        assert second[name].mode == "incremental"
        assert second[name].cutoff > 0
        assert second[name].rows_read <= first[name].rows_read
    for name in names:
        table = entity_table(spark, target, name)
        scanned = table.read()
        top = scanned.agg({"_loader_batch_runtime": "max"}).first()[0]
        assert table.stats() == (scanned.count(), top) == (second[name].rows_in_target, top)
        assert second[name].cutoff == tops[name] - 2_592_000_000
    built = jobs.build_entity(spark, sf001, "orders")
    stored = entity_table(spark, target, "orders").read().drop("_day")
    assert_same_frames(stored, built)


def test_incremental_equals_full_when_history_is_split(spark, sf001):
    """Loading old batches first and refreshing with all batches gives the full build for
    a newest-version entity whose records never lose children."""
    cfg = StageConfig()
    feed = spark.read.parquet(f"{sf001}/transaction_feed.parquet")
    cut = feed.approxQuantile("_loader_batch_runtime", [0.5], 0.0)[0]
    target = fresh_dir(spark, "test-split")
    split_dir = fresh_dir(spark, "test-split-input")
    for name in ("transaction_feed", "exchange_rates"):
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "transaction_feed":
            df = df.where(df._loader_batch_runtime < cut)
        df.write.parquet(f"{split_dir}/{name}.parquet")
    refresh_entities(spark, split_dir, target, ["transactions"], cfg)
    report = refresh_entities(spark, sf001, target, ["transactions"], cfg).first()
    assert report.mode == "incremental"
    stored = entity_table(spark, target, "transactions").read().drop("_day")
    full = jobs.build_entity(spark, sf001, "transactions", cfg)
    assert_same_frames(stored, full)


def test_checks_on_stored_tables_equal_checks_on_fresh_builds(spark, sf001):
    from shopstage.plans import quality
    from shopstage.plans.entities import ENTITIES

    target = fresh_dir(spark, "test-stored-checks")
    names = ["orders", "transactions", "inventory_levels"]
    refresh_entities(spark, sf001, target, names)
    stored = {tuple(r) for r in jobs.check_stored_tables(spark, target).collect()}
    fresh = {tuple(r) for n in names for r in quality.entity_checks(
        ENTITIES[n], jobs.build_entity(spark, sf001, n), ("B",)).collect()}
    assert stored == fresh


def test_tables_are_refreshed_side_by_side_and_reported_in_order(spark, sf0001, monkeypatch):
    both, running, setting = threading.Barrier(2), set(), "spark.sql.adaptive.coalescePartitions.minPartitionSize"

    def wait_for_another(feed, target, entity, *rest):
        assert entity.name not in running  # a table has one writer
        running.add(entity.name)
        both.wait(timeout=20)
        running.discard(entity.name)
        return RefreshResult(entity.name, "full", 0, 1, 1, 1)

    monkeypatch.setattr(refresh, "refresh_from_feed", wait_for_another)
    before = spark.conf.get(setting, None)
    names = ["locations", "disputes", "locations", "disputes"]
    assert [r.entity for r in refresh_entities(spark, sf0001, fresh_dir(spark, "test-side"), names).collect()] == names
    assert spark.conf.get(setting, None) == before
