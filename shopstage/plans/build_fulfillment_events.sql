-- Staged tracking events: newest version rows of each event, status as stored.
WITH src AS (
  SELECT * FROM fulfillment_event_feed
  WHERE lower(source_table) LIKE '%storefront%fulfillment_events'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
)
SELECT split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store,
  CAST(id AS VARCHAR) AS id, CAST(fulfillment_id AS VARCHAR) AS fulfillment_id, status,
  happened_at, shop_id, created_at, updated_at, CAST(order_id AS VARCHAR) AS order_id,
  admin_graphql_api_id, message, country, estimated_delivery_at, city, province, zip, latitude,
  longitude, address1, _loader_user_id, _loader_batch_runtime, _loader_batch_id,
  TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM src
QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
