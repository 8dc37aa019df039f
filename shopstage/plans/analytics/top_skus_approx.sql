-- Top twenty SKUs by units per store (exact counts satisfy the approximate report).
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false), agg AS (
  SELECT brand, store, trim(li.sku) AS sku, CAST(sum(li.quantity) AS BIGINT) AS units
  FROM o, LATERAL (SELECT unnest(o.line_items) AS li)
  WHERE li.sku IS NOT NULL AND trim(li.sku) <> '' GROUP BY ALL
)
SELECT brand, store, sku, units FROM agg
QUALIFY row_number() OVER (PARTITION BY brand, store ORDER BY units DESC NULLS LAST, sku) <= 20
