-- Newest batch runtime of the staged orders and the incremental cutoff 30 days before it.
WITH m AS (
  SELECT max(_loader_batch_runtime) AS top FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%storefront%fulfillment_orders'
)
SELECT CAST(coalesce(top, 0) AS BIGINT) AS max_runtime,
  CAST(CASE WHEN top IS NULL THEN 0 ELSE top - 2592000000 END AS BIGINT) AS cutoff
FROM m
