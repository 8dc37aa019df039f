-- Hours from order creation to its first fulfillment, per store and month.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false), f AS (
  SELECT o.brand, o.store, o.created_at, min(x.f.created_at) AS first_at
  FROM o, LATERAL (SELECT unnest(o.fulfillments) AS f) x
  GROUP BY o.source_table, o.id, o.brand, o.store, o.created_at
)
SELECT brand, store, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS fulfilled_orders,
  avg(date_diff('microsecond', created_at, first_at) / 3.6e9) AS avg_hours,
  max(date_diff('microsecond', created_at, first_at) / 3.6e9) AS max_hours
FROM f WHERE first_at IS NOT NULL GROUP BY ALL
