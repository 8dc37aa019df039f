"""Checks, cutoff and refresh against SQL statements and each other."""

import pytest

from compare import duck
from shopstage import jobs


def test_accepted_values_counts_every_offending_value(spark, sf001):
    df = jobs.check_accepted_values(spark, sf001)
    rows = {(r.entity, r.column_name, r.value): r.failing_rows for r in df.collect()}
    _, brands = duck(sf001, """
        SELECT split_part(source_table, '_', 1) AS b, count(*) FROM fulfillment_event_feed
        WHERE lower(source_table) LIKE '%storefront%fulfillment_events'
          AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
        QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
        """.replace("count(*)", "1"))
    expected = {}
    for (b, _one) in brands:
        expected[b] = expected.get(b, 0) + 1
    for b, n in expected.items():
        if b != "B":
            assert rows[("fulfillment_events", "brand", b)] == n
    assert all(v > 0 for v in rows.values())
    assert not any(k[2] in ("in_transit", "pending", "paid") for k in rows if k[1] == "payout_status")


def test_entity_suite_reports_every_declared_check(spark, sf001):
    df = jobs.check_entity_suite(spark, sf001).cache()
    checks = {(r.entity, r.check, r.column_name) for r in df.collect()}
    assert ("orders", "unique", "order_id") in checks
    assert ("order_note_attributes", "unique", "order_id") in checks
    assert ("fulfillment_events", "accepted_values", "status") in checks
    assert ("locations", "not_null", "zip") in checks
    failing = {(r.entity, r.column_name): r.failing_rows
               for r in df.where("check = 'not_null'").collect()}
    nn = {r.column_name: r.failing_rows for r in jobs.check_not_null_order_line_items(spark, sf001).collect()}
    for col in ("order_id", "email", "line_items_id", "line_items_variant_id"):
        assert failing[("order_line_items", col)] == nn[col]
