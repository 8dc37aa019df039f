-- Shipments ending in failure or attempted delivery, or stalled for 14 days undelivered.
WITH ev AS (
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
), r AS (
  SELECT *, CASE WHEN status = 'failure' THEN 'failure'
                 WHEN status = 'attempted_delivery' THEN 'attempted_delivery'
                 WHEN NOT coalesce(any_delivered, false)
                      AND happened_at < TIMESTAMP '2025-07-03 00:00:00' - INTERVAL 14 DAY THEN 'stalled'
            END AS reason
  FROM ship WHERE rn = 1
)
SELECT fulfillment_id, order_id, reason, status AS last_status, happened_at AS last_happened_at
FROM r WHERE reason IS NOT NULL
