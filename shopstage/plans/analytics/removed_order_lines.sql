-- Lines held by an older version of an order but by no row of its newest runtime.
WITH src AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
), seen AS (
  SELECT source_table, id, li.id AS line_id, max(_loader_batch_runtime) AS last_seen_runtime
  FROM src, LATERAL (SELECT unnest(src.line_items) AS li) WHERE li.id IS NOT NULL GROUP BY ALL
), newest AS (SELECT source_table, id, max(_loader_batch_runtime) AS top FROM src GROUP BY ALL)
SELECT split_part(s.source_table, '_', 1) AS brand, split_part(s.source_table, '_', 2) AS store,
  CAST(s.id AS VARCHAR) AS order_id, CAST(s.line_id AS VARCHAR) AS line_items_id, s.last_seen_runtime
FROM seen s JOIN newest n ON n.source_table = s.source_table AND n.id = s.id
WHERE s.last_seen_runtime < n.top
