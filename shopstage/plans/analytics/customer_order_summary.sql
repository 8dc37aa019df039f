-- Orders, first and last order time and total spent per customer and currency.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false), c AS (SELECT o.*, o.customer[1].id AS customer_id FROM o)
SELECT customer_id, currency, count(*) AS orders, min(created_at) AS first_order_at,
  max(created_at) AS last_order_at,
  CAST(sum(CAST(total_price AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS total_spent
FROM c WHERE customer_id IS NOT NULL GROUP BY ALL
