-- Customers, repeat customers (two or more orders) and their share per store.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false), p AS (
  SELECT brand, store, o.customer[1].id AS customer_id, count(*) AS n
  FROM o WHERE o.customer[1].id IS NOT NULL GROUP BY ALL
)
SELECT brand, store, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
  (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_rate
FROM p GROUP BY ALL
