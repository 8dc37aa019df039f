-- Rows, distinct rows, records and tied records per input table and raw table.
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM order_feed),
  tops AS (
    SELECT source_table, id, count(*) AS n FROM d
    WHERE id IS NOT NULL
    GROUP BY source_table, id, _loader_batch_runtime
    QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
  ), r AS (SELECT source_table, count(*) AS raw_rows, count(DISTINCT id) AS records FROM order_feed GROUP BY ALL)
  SELECT 'order_feed' AS feed, r.source_table, r.raw_rows,
    (SELECT count(*) FROM d WHERE d.source_table = r.source_table) AS distinct_rows, r.records,
    (SELECT count(*) FROM tops WHERE tops.source_table = r.source_table AND tops.n >= 2) AS tied_records
  FROM r
)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM refund_feed),
  tops AS (
    SELECT source_table, id, count(*) AS n FROM d
    WHERE id IS NOT NULL
    GROUP BY source_table, id, _loader_batch_runtime
    QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
  ), r AS (SELECT source_table, count(*) AS raw_rows, count(DISTINCT id) AS records FROM refund_feed GROUP BY ALL)
  SELECT 'refund_feed' AS feed, r.source_table, r.raw_rows,
    (SELECT count(*) FROM d WHERE d.source_table = r.source_table) AS distinct_rows, r.records,
    (SELECT count(*) FROM tops WHERE tops.source_table = r.source_table AND tops.n >= 2) AS tied_records
  FROM r
)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM product_feed),
  tops AS (
    SELECT source_table, id, count(*) AS n FROM d
    WHERE id IS NOT NULL
    GROUP BY source_table, id, _loader_batch_runtime
    QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
  ), r AS (SELECT source_table, count(*) AS raw_rows, count(DISTINCT id) AS records FROM product_feed GROUP BY ALL)
  SELECT 'product_feed' AS feed, r.source_table, r.raw_rows,
    (SELECT count(*) FROM d WHERE d.source_table = r.source_table) AS distinct_rows, r.records,
    (SELECT count(*) FROM tops WHERE tops.source_table = r.source_table AND tops.n >= 2) AS tied_records
  FROM r
)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM customer_feed),
  tops AS (
    SELECT source_table, id, count(*) AS n FROM d
    WHERE id IS NOT NULL
    GROUP BY source_table, id, _loader_batch_runtime
    QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
  ), r AS (SELECT source_table, count(*) AS raw_rows, count(DISTINCT id) AS records FROM customer_feed GROUP BY ALL)
  SELECT 'customer_feed' AS feed, r.source_table, r.raw_rows,
    (SELECT count(*) FROM d WHERE d.source_table = r.source_table) AS distinct_rows, r.records,
    (SELECT count(*) FROM tops WHERE tops.source_table = r.source_table AND tops.n >= 2) AS tied_records
  FROM r
)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM transaction_feed),
  tops AS (
    SELECT source_table, id, count(*) AS n FROM d
    WHERE id IS NOT NULL
    GROUP BY source_table, id, _loader_batch_runtime
    QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
  ), r AS (SELECT source_table, count(*) AS raw_rows, count(DISTINCT id) AS records FROM transaction_feed GROUP BY ALL)
  SELECT 'transaction_feed' AS feed, r.source_table, r.raw_rows,
    (SELECT count(*) FROM d WHERE d.source_table = r.source_table) AS distinct_rows, r.records,
    (SELECT count(*) FROM tops WHERE tops.source_table = r.source_table AND tops.n >= 2) AS tied_records
  FROM r
)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM balance_transaction_feed),
  tops AS (
    SELECT source_table, id, count(*) AS n FROM d
    WHERE id IS NOT NULL
    GROUP BY source_table, id, _loader_batch_runtime
    QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
  ), r AS (SELECT source_table, count(*) AS raw_rows, count(DISTINCT id) AS records FROM balance_transaction_feed GROUP BY ALL)
  SELECT 'balance_transaction_feed' AS feed, r.source_table, r.raw_rows,
    (SELECT count(*) FROM d WHERE d.source_table = r.source_table) AS distinct_rows, r.records,
    (SELECT count(*) FROM tops WHERE tops.source_table = r.source_table AND tops.n >= 2) AS tied_records
  FROM r
)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM dispute_feed),
  tops AS (
    SELECT source_table, id, count(*) AS n FROM d
    WHERE id IS NOT NULL
    GROUP BY source_table, id, _loader_batch_runtime
    QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
  ), r AS (SELECT source_table, count(*) AS raw_rows, count(DISTINCT id) AS records FROM dispute_feed GROUP BY ALL)
  SELECT 'dispute_feed' AS feed, r.source_table, r.raw_rows,
    (SELECT count(*) FROM d WHERE d.source_table = r.source_table) AS distinct_rows, r.records,
    (SELECT count(*) FROM tops WHERE tops.source_table = r.source_table AND tops.n >= 2) AS tied_records
  FROM r
)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM checkout_feed),
  tops AS (
    SELECT source_table, id, count(*) AS n FROM d
    WHERE id IS NOT NULL
    GROUP BY source_table, id, _loader_batch_runtime
    QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
  ), r AS (SELECT source_table, count(*) AS raw_rows, count(DISTINCT id) AS records FROM checkout_feed GROUP BY ALL)
  SELECT 'checkout_feed' AS feed, r.source_table, r.raw_rows,
    (SELECT count(*) FROM d WHERE d.source_table = r.source_table) AS distinct_rows, r.records,
    (SELECT count(*) FROM tops WHERE tops.source_table = r.source_table AND tops.n >= 2) AS tied_records
  FROM r
)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM fulfillment_event_feed),
  tops AS (
    SELECT source_table, id, count(*) AS n FROM d
    WHERE id IS NOT NULL
    GROUP BY source_table, id, _loader_batch_runtime
    QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
  ), r AS (SELECT source_table, count(*) AS raw_rows, count(DISTINCT id) AS records FROM fulfillment_event_feed GROUP BY ALL)
  SELECT 'fulfillment_event_feed' AS feed, r.source_table, r.raw_rows,
    (SELECT count(*) FROM d WHERE d.source_table = r.source_table) AS distinct_rows, r.records,
    (SELECT count(*) FROM tops WHERE tops.source_table = r.source_table AND tops.n >= 2) AS tied_records
  FROM r
)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM inventory_level_feed),
  tops AS (
    SELECT source_table, inventory_item_id, count(*) AS n FROM d
    WHERE inventory_item_id IS NOT NULL
    GROUP BY source_table, inventory_item_id, _loader_batch_runtime
    QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, inventory_item_id)
  ), r AS (SELECT source_table, count(*) AS raw_rows, count(DISTINCT inventory_item_id) AS records FROM inventory_level_feed GROUP BY ALL)
  SELECT 'inventory_level_feed' AS feed, r.source_table, r.raw_rows,
    (SELECT count(*) FROM d WHERE d.source_table = r.source_table) AS distinct_rows, r.records,
    (SELECT count(*) FROM tops WHERE tops.source_table = r.source_table AND tops.n >= 2) AS tied_records
  FROM r
)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM location_feed),
  tops AS (
    SELECT source_table, id, count(*) AS n FROM d
    WHERE id IS NOT NULL
    GROUP BY source_table, id, _loader_batch_runtime
    QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
  ), r AS (SELECT source_table, count(*) AS raw_rows, count(DISTINCT id) AS records FROM location_feed GROUP BY ALL)
  SELECT 'location_feed' AS feed, r.source_table, r.raw_rows,
    (SELECT count(*) FROM d WHERE d.source_table = r.source_table) AS distinct_rows, r.records,
    (SELECT count(*) FROM tops WHERE tops.source_table = r.source_table AND tops.n >= 2) AS tied_records
  FROM r
)
