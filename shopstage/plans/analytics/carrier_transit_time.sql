-- Delivered fulfillments and average hours to delivery per tracking company.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false), ev AS (
  SELECT * FROM fulfillment_event_feed
  WHERE lower(source_table) LIKE '%storefront%fulfillment_events' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), ship AS (
  SELECT fulfillment_id, order_id, status, happened_at,
    count(*) OVER (PARTITION BY fulfillment_id) AS events,
    bool_or(status = 'delivered') OVER (PARTITION BY fulfillment_id) AS any_delivered,
    row_number() OVER (PARTITION BY fulfillment_id ORDER BY happened_at DESC NULLS LAST,
                       created_at DESC NULLS LAST, id DESC NULLS LAST) AS rn
  FROM ev WHERE fulfillment_id IS NOT NULL
), ful AS (
  SELECT f.id AS fulfillment_id, f.tracking_company, f.created_at AS shipped_at
  FROM o, LATERAL (SELECT unnest(o.fulfillments) AS f)
), d AS (
  SELECT fulfillment_id, min(happened_at) AS delivered_at FROM ev WHERE status = 'delivered' GROUP BY ALL
)
SELECT tracking_company, count(*) AS delivered,
  avg(date_diff('microsecond', shipped_at, delivered_at) / 3.6e9) AS avg_transit_hours
FROM ful JOIN d USING (fulfillment_id) GROUP BY ALL
