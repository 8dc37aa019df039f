"""Operators on small made-up rows: feed selection, tags, loader columns, time shift,
rate defaults and version rules."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from shopstage.config import StageConfig
from shopstage.functions.columns import store_country
from shopstage.operators.flatten import unnest_outer
from shopstage.operators.rates import RateTable, attach_exchange_rate
from shopstage.operators.versions import earliest_version, latest_row, latest_version
from shopstage.plans.orders import HEADER, build_orders
from shopstage.sources import feeds
from shopstage.sources.feeds import normalize_load_metadata, select_feed, tag_brand_store

T0 = dt.datetime(2024, 5, 1, 23, 30)


def test_feed_selection_uses_like_wildcards_and_exclusions(spark):
    names = ["a_b_storefront_orders", "A_B_STOREFRONT_ORDERS", "a_b_storefront_fulfillment_orders",
             "v1_b_storefront_orders", "a_googleanalytics_storefront_orders", "a_b_storefront_tender_transactions",
             "a_b_storefront_transactions", "a_b_storefront_balanceXtransactions"]
    df = spark.createDataFrame([(n,) for n in names], "source_table string")
    orders = {r.source_table for r in df.where(feeds.feed_filter(feeds.ORDERS)).collect()}
    assert orders == {"a_b_storefront_orders", "A_B_STOREFRONT_ORDERS"}
    tx = {r.source_table for r in df.where(feeds.feed_filter(feeds.TRANSACTIONS)).collect()}
    assert tx == {"a_b_storefront_transactions"}
    balance = {r.source_table for r in df.where(feeds.feed_filter(feeds.BALANCE_TRANSACTIONS)).collect()}
    assert balance == {"a_b_storefront_balanceXtransactions"}


def test_brand_and_store_from_tokens_or_constants(spark):
    df = spark.createDataFrame([("Helio_EU_storefront_orders",), ("solo",)], "source_table string")
    got = [(r.brand, r.store) for r in tag_brand_store(df, StageConfig()).collect()]
    assert got == [("Helio", "EU"), ("solo", "")]
    cfg = StageConfig(brand_from_table_name=False, default_brand="House", store_position=0)
    got = [(r.brand, r.store) for r in tag_brand_store(df, cfg).collect()]
    assert got == [("House", "Helio"), ("House", "solo")]


def test_loader_columns_accepted_without_underscore(spark):
    df = spark.createDataFrame([(1, "u", 2, 3)], "id bigint, loader_user_id string, "
                               "loader_batch_runtime bigint, loader_batch_id bigint")
    out = normalize_load_metadata(df)
    assert out.columns == ["id", "_loader_user_id", "_loader_batch_runtime", "_loader_batch_id"]


def _orders(spark, rows):
    ddl = ("id bigint, source_table string, _loader_user_id string, _loader_batch_runtime bigint, "
           "_loader_batch_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, "
           "processed_at timestamp_ntz, currency string, total_price string, "
           "discount_codes array<struct<code: string, amount: string, type: string>>")
    df = spark.createDataFrame(rows, ddl)
    for name, _ in HEADER:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    return df


def test_time_shift_per_table_and_rate_on_unshifted_day(spark):
    rows = [(1, "a_ca_storefront_orders", "u", 5, 1, T0, T0, T0, "CAD", "10.00", None),
            (2, "a_us_storefront_orders", "u", 5, 1, T0, T0, T0, "CAD", "10.00", [("X", "1", "fixed")])]
    rates = spark.createDataFrame(
        [(T0.date(), "USD", "CAD", decimal.Decimal("1.3")), (T0.date(), "USD", "CAD", decimal.Decimal("1.3"))],
        "date date, from_currency_code string, to_currency_code string, value decimal(38,9)")
    cfg = StageConfig(timezone_conversion=True, timezone_offsets={"a_ca_storefront_orders": 2})
    out = {(r.order_id, r.discount_code): r for r in build_orders(_orders(spark, rows), RateTable(rates, cfg), cfg).collect()}
    # repeated rate rows each give a row; the discount code multiplies nothing else
    assert len(out) == 2 and build_orders(_orders(spark, rows), RateTable(rates, cfg), cfg).count() == 4
    assert out[(1, None)].created_at == T0 + dt.timedelta(hours=2)
    assert out[(2, "X")].created_at == T0
    assert out[(1, None)].exchange_currency_rate == decimal.Decimal("1.3")


def test_rate_defaults_without_match_or_with_conversion_off(spark):
    df = spark.createDataFrame([("EUR", T0), (None, T0), ("CAD", None)], "currency string, t timestamp_ntz")
    rates = spark.createDataFrame([(T0.date(), "USD", "CAD", decimal.Decimal("1.3"))],
                                  "date date, from_currency_code string, to_currency_code string, value decimal(38,9)")
    got = attach_exchange_rate(df, RateTable(rates, StageConfig()), F.col("t"), F.col("currency")).collect()
    assert sorted((r.currency or "", r.exchange_currency_rate, r.exchange_currency_code or "") for r in got) == [
        ("", decimal.Decimal(1), ""), ("CAD", decimal.Decimal(1), "CAD"), ("EUR", decimal.Decimal(1), "EUR")]
    off = StageConfig(currency_conversion=False)
    got = attach_exchange_rate(df, RateTable(rates, off), F.col("t"), F.col("currency")).collect()
    assert {r.exchange_currency_rate for r in got} == {decimal.Decimal(1)}


def test_version_rules(spark):
    rows = [("t", 1, 10, 1, "a"), ("t", 1, 10, 2, "b"), ("t", 1, 9, 3, "c"), ("t", 1, 9, 4, "d"),
            ("t", 1, 10, 2, "b"), ("u", 1, 5, 1, "e")]
    df = spark.createDataFrame(rows, "source_table string, id bigint, _loader_batch_runtime bigint, "
                               "_loader_batch_id bigint, v string")
    keys = ["source_table", "id"]
    assert sorted(r.v for r in latest_version(df, keys).collect()) == ["a", "b", "b", "e"]
    assert sorted(r.v for r in latest_row(df, keys).collect()) == ["b", "e"]
    assert sorted(r.v for r in earliest_version(df, keys).collect()) == ["d", "e"]


def test_store_country_map_is_exact(spark):
    df = spark.createDataFrame([("UK",), ("us",), ("Amazon.co.mx",), (None,), ("INR",)], "c string")
    got = [r.x for r in df.select(store_country("c").alias("x")).collect()]
    assert got == ["United Kingdom", "us", "Mexico", None, "India"]


def test_select_feed_reads_underscore_free_loader_columns(spark):
    df = spark.createDataFrame([(1, "a_b_storefront_orders", "u", 2, 3)],
                               "id bigint, source_table string, loader_user_id string, "
                               "loader_batch_runtime bigint, loader_batch_id bigint")
    assert select_feed(df, feeds.ORDERS).columns[-1] == "_loader_batch_id"


def test_catalog_tables_are_found_by_pattern_and_unioned_by_name(spark):
    from shopstage.sources.catalog import catalog_feed

    # Made-up raw tables: two stores of one feed, one excluded table, one other feed.
    spark.createDataFrame([(1, "u", 5, 1, "x")], "id bigint, _loader_user_id string, "
                          "_loader_batch_runtime bigint, _loader_batch_id bigint, note string"
                          ).createOrReplaceTempView("acme_us_storefront_disputes")
    spark.createDataFrame([(2, "u", 6, 2)], "id bigint, loader_user_id string, loader_batch_runtime bigint, "
                          "loader_batch_id bigint").createOrReplaceTempView("acme_ca_storefront_disputes")
    spark.createDataFrame([(3,)], "id bigint").createOrReplaceTempView("v1_ca_storefront_disputes")
    spark.createDataFrame([(4,)], "id bigint").createOrReplaceTempView("acme_ca_storefront_orders")
    feed = catalog_feed(spark, feeds.DISPUTES)
    rows = sorted((r.source_table, r.id, r._loader_batch_runtime, r.note) for r in feed.collect())
    assert rows == [("acme_ca_storefront_disputes", 2, 6, None), ("acme_us_storefront_disputes", 1, 5, "x")]


def test_sequence_numbers_copies_and_distinct_rows(spark):
    from shopstage.operators.versions import sequence_children

    rows = [("o1", "a")] * 500 + [("o1", "b"), ("o1", None), ("o2", "a"), (None, "z"), (None, "z")]
    df = spark.createDataFrame(rows, "k string, v string")
    out = sequence_children(df, ["k"], [F.col("v").asc_nulls_first()]).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.k, []).append((r._seq_id, r.v))
    assert sorted(s for s, _ in by_key["o1"]) == list(range(1, 503))
    assert dict((s, v) for s, v in by_key["o1"] if v != "a") == {1: None, 502: "b"}
    assert sorted(by_key["o2"]) == [(1, "a")] and sorted(by_key[None]) == [(1, "z"), (2, "z")]


def test_numbered_rows_are_grouped_whole(spark, capsys):
    from shopstage.operators.versions import sequence_children

    df = spark.createDataFrame([("o1", "b", None), ("o1", "a", 2), ("o1", "a", 1), ("o1", "a", 1)], "k string, v string, w int")
    out = sequence_children(df, ["k"], [F.col("v").asc_nulls_first()], "n")
    assert out.columns == ["k", "v", "w", "n"]
    assert sorted((r.n, r.v, r.w) for r in out.collect()) == [(1, "a", 1), (2, "a", 1), (3, "a", 2), (4, "b", None)]
    out.explain()
    assert "HashAggregate(keys=[__row" in capsys.readouterr().out


def test_choosing_versions_sorts_no_whole_rows(spark, capsys):
    rows = [("t", 1, 5, "old"), ("t", 1, 6, "new"), ("t", 1, 6, "new"), (None, 1, 3, "x"), ("u", None, 2, "y")]
    newest = latest_version(spark.createDataFrame(rows, "source_table string, id long, _loader_batch_runtime long, v string"), ["source_table", "id"])
    assert sorted(r.v for r in newest.collect()) == ["new", "new", "x", "y"]
    newest.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_components_of_long_chains_hubs_and_loops(spark):
    from shopstage.operators.graph import link_components

    chain = [(i, i + 1) for i in range(100, 400)]
    links = chain + [(1000, 1000 + k) for k in range(1, 40)] + [(7, 7), (9, 8), (8, 9)]
    found = {r.node: r.component for r in link_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 401)} | {1000 + k: 1000 for k in range(40)} | {8: 8, 9: 8}
    assert found == want
    assert link_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_unnest_of_named_fields_reads_no_other_nested_field(spark, tmp_path, capsys):
    rows = [(1, [(10, "a", ["x"]), (11, None, None)]), (2, []), (3, None)]
    spark.createDataFrame(rows, "id int, items array<struct<id: int, name: string, unused: array<string>>>").write.parquet(f"{tmp_path}/t")
    got = unnest_outer(spark.read.parquet(f"{tmp_path}/t"), "items", "i", ["id", "name"]).select("id", "i.id", "i.name")
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 10, "a"), (1, 11, None), (2, None, None), (3, None, None)]
    got.explain()
    assert "unused" not in capsys.readouterr().out
