-- Revenue, cost of goods and margin per variant, store and currency.
WITH cur AS (
  SELECT * FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM cur WHERE test = false
), sold AS (
  SELECT brand, store, currency, li.variant_id AS variant_id, CAST(sum(li.quantity) AS BIGINT) AS units,
    CAST(sum(CAST(li.price AS DECIMAL(38,9)) * li.quantity) AS DECIMAL(38,9)) AS revenue
  FROM o, LATERAL (SELECT unnest(o.line_items) AS li) x WHERE li.variant_id IS NOT NULL GROUP BY ALL
), p AS (
  SELECT * FROM product_feed
  WHERE lower(source_table) LIKE '%storefront%products' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), item AS (
  SELECT x.v.id AS variant_id, x.v.inventory_item_id AS item_id
  FROM p, LATERAL (SELECT unnest(p.variants) AS v) x WHERE x.v.inventory_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY x.v.id ORDER BY p.id NULLS LAST, x.v.inventory_item_id) = 1
), costs AS (
  SELECT id AS item_id, CAST(cost AS DECIMAL(38,9)) AS unit_cost FROM inventory_item_feed
  WHERE lower(source_table) LIKE '%storefront%inventory_items' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loader_batch_runtime DESC,
                             _loader_batch_id DESC, source_table) = 1
), j AS (
  SELECT brand, store, currency, variant_id, units, revenue, CAST(units * unit_cost AS DECIMAL(38,9)) AS cost
  FROM sold LEFT JOIN item USING (variant_id) LEFT JOIN costs USING (item_id)
)
SELECT *, CAST(revenue - cost AS DECIMAL(38,9)) AS margin,
  CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_rate
FROM j
