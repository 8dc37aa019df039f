"""Model-driven reports: held-out accuracy on planted signal, and a brute-force forecast."""

import datetime as dt
import random
from collections import defaultdict

from compare import duck
from shopstage.plans.analytics.forecast import variant_demand_forecast

ORDER_SCHEMA = (
    "id bigint, source_table string, _loader_user_id string, _loader_batch_runtime bigint, "
    "_loader_batch_id bigint, test boolean, created_at timestamp_ntz, total_price string, "
    "currency string, gateway string, source_name string, email string, "
    "line_items array<struct<id: bigint, variant_id: bigint, quantity: bigint, price: string>>, "
    "discount_codes array<struct<code: string, amount: string, type: string>>, "
    "customer array<struct<id: bigint, email: string>>, "
    "billing_address array<struct<country_code: string>>, "
    "shipping_address array<struct<country_code: string>>")
TX_SCHEMA = ("id bigint, source_table string, _loader_user_id string, _loader_batch_runtime bigint, "
             "_loader_batch_id bigint, order_id bigint, status string, kind string")
DISPUTE_SCHEMA = ("id bigint, source_table string, _loader_user_id string, "
                  "_loader_batch_runtime bigint, _loader_batch_id bigint, order_id bigint")


def test_forecast_equals_weekday_means(spark, sf001):
    _, daily = duck(sf001, """
        WITH o AS (
          SELECT * FROM order_feed
          WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
            AND lower(source_table) NOT LIKE '%googleanalytics%'
          QUALIFY row_number() OVER (PARTITION BY source_table, id
                                     ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1)
        SELECT split_part(source_table, '_', 1), split_part(source_table, '_', 2), li.variant_id,
               CAST(created_at AS DATE), sum(coalesce(li.quantity, 0))
        FROM o, LATERAL (SELECT unnest(o.line_items) AS li)
        WHERE test = false AND li.variant_id IS NOT NULL GROUP BY ALL""")
    as_of = max(r[3] for r in daily)
    start = as_of - dt.timedelta(days=55)
    sums = defaultdict(lambda: [0.0] * 7)
    for b, s, v, d, u in daily:
        sums[(b, s, v)][d.weekday()] += u if start <= d <= as_of else 0  # all ever sold are forecast
    want = {}
    for key, per_day in sums.items():
        for k in range(1, 29):
            day = as_of + dt.timedelta(days=k)
            want[key + (day,)] = per_day[day.weekday()] / 8
    got = {(r.brand, r.store, r.variant_id, r.forecast_date): r.forecast_units
           for r in variant_demand_forecast(spark.read.parquet(f"{sf001}/order_feed.parquet")).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
