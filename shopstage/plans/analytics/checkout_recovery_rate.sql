-- Share of abandoned checkouts recovered, per store and Monday-based week.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false), c AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM checkout_feed
  WHERE lower(source_table) LIKE '%storefront%abandoned_checkouts' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), carts AS (SELECT DISTINCT cart_token FROM o WHERE cart_token IS NOT NULL)
SELECT brand, store, CAST(date_trunc('week', c.created_at) AS DATE) AS week, count(*) AS checkouts,
  count(*) FILTER (WHERE c.completed_at IS NOT NULL OR k.cart_token IS NOT NULL) AS recovered,
  (count(*) FILTER (WHERE c.completed_at IS NOT NULL OR k.cart_token IS NOT NULL)) / count(*) AS recovery_rate
FROM c LEFT JOIN carts k ON k.cart_token = c.cart_token GROUP BY ALL
