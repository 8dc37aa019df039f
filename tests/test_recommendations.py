"""Recommendations on made-up purchases with a planted taste."""

import datetime as dt
import random
from collections import Counter

from shopstage.plans.analytics.recommendations import hit_rates, recommend

SCHEMA = "customer_id long, order_key struct<id: long, source_table: string>, created_at timestamp_ntz, product_id long"


def _purchases(spark):
    """Made-up purchases: each customer buys from one of four groups of twenty products; one buys nearly all."""
    rng, rows = random.Random(3), []
    for customer in range(1, 201):
        for order in range(3):
            at = dt.datetime(2025, 1, 1) + dt.timedelta(days=order, minutes=customer)
            rows += [(customer, (customer * 10 + order, "a_b_storefront_orders"), at, 100 * (customer % 4) + rng.randrange(20)) for _ in range(4)]
    rows += [(999, (1, "a_b_storefront_orders"), dt.datetime(2025, 1, 1), 100 * g + p) for g in range(4) for p in range(20) if (g, p) > (0, 2)]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_recommendations_follow_taste_and_are_complete(spark):
    frame, rows = _purchases(spark)
    got = recommend(frame).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, recommend(frame).collect()))
    bought = {(r[0], r[3]) for r in rows}
    products, own = {p for _, p in bought}, Counter(c for c, _ in bought)
    by_customer = {c: sorted((r for r in got if r.customer_id == c), key=lambda r: r.rank) for c in own}
    for customer, found in by_customer.items():
        assert [r.rank for r in found] == list(range(1, min(10, len(products) - own[customer]) + 1))
        assert all(a.score >= b.score for a, b in zip(found, found[1:]))
        names = {r.product_id for r in found}
        assert len(names) == len(found) and names <= products and not any((customer, p) in bought for p in names)
    first = [r for r in got if r.rank == 1 and r.customer_id != 999]
    assert sum(r.product_id // 100 == r.customer_id % 4 for r in first) > 0.9 * len(first)
    rates = hit_rates(frame).first()
    assert rates.customers == 200 and rates.recommended > 2 * rates.random and rates.recommended > rates.best_sellers


def test_no_purchases(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert recommend(nothing).isEmpty()
    assert tuple(hit_rates(nothing).first()) == (0, 0.0, 0.0, 0.0)
