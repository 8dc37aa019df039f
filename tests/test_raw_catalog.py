"""Staging from catalog tables and from feeds with JSON text; all raw rows are made up for the tests."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same_frames
from shopstage import jobs
from shopstage.config import StageConfig
from shopstage.plans.refresh import entity_table, refresh_catalog_entities, rows_per_store
from shopstage.session import fresh_dir
from shopstage.sources.catalog import matching_tables
from shopstage.sources.feeds import DISPUTES, ORDERS
from shopstage.sources.schemas import conform, empty_feed

DAY = 86_400_000
RATES = "date date, from_currency_code string, to_currency_code string, value decimal(38,9)"


def _dispute(number, status, runtime, day=1):
    return number, 7, status, "EUR", "5.00", dt.datetime(2024, 5, day), "u", runtime, 1


def _save(spark, schema, name, rows):
    frame = spark.createDataFrame(rows, "id bigint, order_id bigint, status string, currency string, amount string, initiated_at timestamp_ntz, "
                                        "_loader_user_id string, _loader_batch_runtime bigint, _loader_batch_id bigint")
    frame.write.mode("append").saveAsTable(f"{schema}.{name}")


def test_two_stores_load_then_merge(spark):
    schema = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{fresh_dir(spark, 'test-schema')}'")
    _save(spark, schema, "Acme_US_webshop_disputes", [_dispute(1, "open", DAY), _dispute(1, "lost", 2 * DAY), _dispute(2, "open", 2 * DAY)])
    _save(spark, schema, "acme_ca_webshop_disputes", [_dispute(9, "won", 40 * DAY)])
    _save(spark, schema, "acme_ca_storefront_disputes", [_dispute(5, "of another platform", DAY)])
    target, cfg, rates = fresh_dir(spark, "test-catalog"), StageConfig(platform="Webshop"), spark.createDataFrame([], RATES)
    layouts = {"disputes": {"merge_key": ("id",), "partition_by": None, "cluster_by": ("status",)}}

    def refresh():
        return {r.entity: (r.mode, r.rows_in_target) for r in
                refresh_catalog_entities(spark, target, ["disputes", "orders"], cfg, rates, schema, layouts).collect()}

    assert refresh() == {"disputes": ("full", 3), "orders": ("full", 0)}
    table = entity_table(spark, target, "disputes")
    assert len(table.manifest()) == 1  # not partitioned by day
    assert sorted((r.store, r.id, r.status) for r in table.read().collect()) == [("ca", "9", "won"), ("us", "1", "lost"), ("us", "2", "open")]
    assert "discount_code" in entity_table(spark, target, "orders").read().columns
    assert sorted(map(tuple, rows_per_store(spark, target).collect())) == [("disputes", "acme", "ca", 1), ("disputes", "acme", "us", 2)]
    # a later batch replaces one record and brings a new one; older rows stay
    _save(spark, schema, "acme_us_webshop_disputes", [_dispute(2, "lost", 41 * DAY, 3), _dispute(3, "open", 41 * DAY)])
    spark.catalog.refreshTable(f"{schema}.acme_us_webshop_disputes")
    assert refresh()["disputes"] == ("incremental", 4)
    assert sorted((r.id, r.status) for r in entity_table(spark, target, "disputes").read().collect()) == [("1", "lost"), ("2", "lost"), ("3", "open"), ("9", "won")]


def test_names_are_matched_in_any_case_but_not_twice():
    names = ["B_us_Webshop_orders", "b_us_webshop_fulfillment_orders", "b_us_storefront_orders", "v1_us_webshop_orders"]
    assert matching_tables(names, ORDERS, "webshop") == ["B_us_Webshop_orders"]
    with pytest.raises(ValueError, match="letter case"):
        matching_tables(["a_b_storefront_disputes", "A_b_storefront_disputes"], DISPUTES)


def _refund(text):
    return 1, "a_b_storefront_refunds", "u", 1, 1, text


def test_json_text_gives_exact_values_or_fails(spark):
    columns = "id bigint, source_table string, _loader_user_id string, _loader_batch_runtime bigint, _loader_batch_id bigint, refund_line_items string"
    good = '[{"id": 3, "subtotal": 12345678901234567890.123456789, "line_item": [{"title": "\\u00e9 😀"}], "extra": 1}] '
    rows = conform(spark.createDataFrame([_refund(good), _refund("[]"), _refund(None)], columns), "refund_feed")
    assert rows.select(*empty_feed(spark, "refund_feed").columns).schema == empty_feed(spark, "refund_feed").schema
    line, empty, null = (r.refund_line_items for r in rows.collect())
    assert (str(line[0].subtotal), line[0].line_item[0].title, line[0].quantity) == ("12345678901234567890.123456789", "é 😀", None)
    assert empty == [] and null is None
    for broken in ("", "x", '{"id": 3}', '[{"id": 3}', '[{"id": "x"}]', "[] trailing"):
        with pytest.raises(Exception):
            conform(spark.createDataFrame([_refund(broken)], columns), "refund_feed").select("refund_line_items").collect()


def test_tables_from_json_text_equal_native_ones(spark, sf0001):
    folder = fresh_dir(spark, "test-json")
    for name in ("refund_feed", "product_feed", "customer_feed", "exchange_rates"):
        feed = spark.read.parquet(f"{sf0001}/{name}.parquet")
        nested = [c for c, kind in feed.dtypes if kind.startswith("array")]
        feed.withColumns({c: F.to_json(c, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}) for c in nested}).write.parquet(f"{folder}/{name}.parquet")
    target = fresh_dir(spark, "test-profile")
    profile = {(r.entity, r.column_name): r for r in jobs.stage_and_profile(spark, folder, target).collect()}
    for name in ("products", "customers", "refund_transactions", "refund_line_taxes", "refund_lines", "refund_line_details"):
        native = jobs.build_entity(spark, sf0001, name)
        assert_same_frames(entity_table(spark, target, name).read().drop("_day"), native)
        if (name, "brand") in profile:
            rows = native.collect()
            for column in set(native.columns) - {"_last_updated", "_run_id", "_seq_id"}:
                values = [r[column] for r in rows if r[column] is not None]
                found = profile[name, column]
                assert (found.rows, found.filled, found.distinct_values) == (len(rows), len(values), len(set(values))), (name, column)
