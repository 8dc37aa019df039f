-- Newest value of each staged table's recency column, checked against 2025-07-02 00:00.
WITH f AS (
  SELECT 'order_feed' AS t, source_table, id, _loader_batch_runtime AS rt, _loader_batch_id AS b,
         updated_at AS c FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE '%storefront%fulfillment_orders'
  UNION ALL SELECT 'customer_feed', source_table, id, _loader_batch_runtime, _loader_batch_id, updated_at
    FROM customer_feed WHERE lower(source_table) LIKE '%storefront%customers'
  UNION ALL SELECT 'product_feed', source_table, id, _loader_batch_runtime, _loader_batch_id, updated_at
    FROM product_feed WHERE lower(source_table) LIKE '%storefront%products'
  UNION ALL SELECT 'transaction_feed', source_table, id, _loader_batch_runtime, _loader_batch_id, created_at
    FROM transaction_feed WHERE lower(source_table) LIKE '%storefront%transactions'
      AND lower(source_table) NOT LIKE '%tender%' AND lower(source_table) NOT LIKE '%balance%'
  UNION ALL SELECT 'balance_transaction_feed', source_table, id, _loader_batch_runtime, _loader_batch_id, processed_at
    FROM balance_transaction_feed WHERE lower(source_table) LIKE '%storefront%balance_transactions'
  UNION ALL SELECT 'dispute_feed', source_table, id, _loader_batch_runtime, _loader_batch_id, initiated_at
    FROM dispute_feed WHERE lower(source_table) LIKE '%storefront%disputes'
  UNION ALL SELECT 'checkout_feed', source_table, id, _loader_batch_runtime, _loader_batch_id, updated_at
    FROM checkout_feed WHERE lower(source_table) LIKE '%storefront%abandoned_checkouts'
  UNION ALL SELECT 'fulfillment_event_feed', source_table, id, _loader_batch_runtime, _loader_batch_id, updated_at
    FROM fulfillment_event_feed WHERE lower(source_table) LIKE '%storefront%fulfillment_events'
  UNION ALL SELECT 'location_feed', source_table, id, _loader_batch_runtime, _loader_batch_id, updated_at
    FROM location_feed WHERE lower(source_table) LIKE '%storefront%locations'
), kept AS (
  SELECT * FROM f
  WHERE lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
  QUALIFY rt = max(rt) OVER (PARTITION BY t, source_table, id)
), inv AS (
  SELECT updated_at AS c FROM inventory_level_feed
  WHERE lower(source_table) LIKE '%storefront%inventory_levels'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
  QUALIFY _loader_batch_runtime = min(_loader_batch_runtime) OVER (PARTITION BY source_table, inventory_item_id)
     AND _loader_batch_id = max(_loader_batch_id) FILTER (WHERE TRUE) OVER (PARTITION BY source_table, inventory_item_id, _loader_batch_runtime)
), m AS (
  SELECT 'orders' AS entity, 'updated_at' AS column_name, (SELECT max(c) FROM kept WHERE t = 'order_feed') AS newest, 1 AS o
  UNION ALL SELECT 'order_line_items', 'updated_at', (SELECT max(c) FROM kept WHERE t = 'order_feed'), 2
  UNION ALL SELECT 'customers', 'updated_at', (SELECT max(c) FROM kept WHERE t = 'customer_feed'), 3
  UNION ALL SELECT 'products', 'updated_at', (SELECT max(c) FROM kept WHERE t = 'product_feed'), 4
  UNION ALL SELECT 'transactions', 'created_at', (SELECT max(c) FROM kept WHERE t = 'transaction_feed'), 5
  UNION ALL SELECT 'balance_transactions', 'processed_at', (SELECT max(c) FROM kept WHERE t = 'balance_transaction_feed'), 6
  UNION ALL SELECT 'disputes', 'initiated_at', (SELECT max(c) FROM kept WHERE t = 'dispute_feed'), 7
  UNION ALL SELECT 'abandoned_checkouts', 'updated_at', (SELECT max(c) FROM kept WHERE t = 'checkout_feed'), 8
  UNION ALL SELECT 'fulfillment_events', 'updated_at', (SELECT max(c) FROM kept WHERE t = 'fulfillment_event_feed'), 9
  UNION ALL SELECT 'inventory_levels', 'updated_at', (SELECT max(c) FROM inv), 10
  UNION ALL SELECT 'locations', 'updated_at', (SELECT max(c) FROM kept WHERE t = 'location_feed'), 11
)
SELECT entity, column_name, newest,
  coalesce(newest >= TIMESTAMP '2025-07-02 00:00:00', false) AS passed
FROM m
