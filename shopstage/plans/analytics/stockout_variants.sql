-- Variants of current products with zero or less stock summed over locations.
WITH lv AS (
  SELECT * FROM inventory_level_feed
  WHERE lower(source_table) LIKE '%storefront%inventory_levels' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
), onhand AS (
  SELECT inventory_item_id, location_id, available, updated_at AS as_of FROM lv
  QUALIFY row_number() OVER (PARTITION BY inventory_item_id, location_id
    ORDER BY updated_at DESC NULLS LAST, _loader_batch_runtime DESC NULLS LAST,
             _loader_batch_id DESC NULLS LAST, available DESC NULLS LAST) = 1
), p AS (
  SELECT * FROM product_feed
  WHERE lower(source_table) LIKE '%storefront%products' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), v AS (
  SELECT x.v.id AS variant_id, p.id AS product_id, x.v.sku AS sku, p.title AS title,
         x.v.inventory_item_id AS inventory_item_id
  FROM p, LATERAL (SELECT unnest(p.variants) AS v) x WHERE x.v.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY x.v.id ORDER BY p.id NULLS LAST,
                             x.v.inventory_item_id NULLS LAST, x.v.sku NULLS LAST) = 1
)
SELECT variant_id, product_id, sku, title,
  CAST(sum(coalesce(available, 0)) AS BIGINT) AS total_available, count(*) AS locations
FROM v JOIN onhand USING (inventory_item_id)
GROUP BY ALL HAVING sum(coalesce(available, 0)) <= 0
