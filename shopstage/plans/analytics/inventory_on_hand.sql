-- Latest available stock per inventory item and location.
WITH lv AS (
  SELECT * FROM inventory_level_feed
  WHERE lower(source_table) LIKE '%storefront%inventory_levels' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
), onhand AS (
  SELECT inventory_item_id, location_id, available, updated_at AS as_of FROM lv
  QUALIFY row_number() OVER (PARTITION BY inventory_item_id, location_id
    ORDER BY updated_at DESC NULLS LAST, _loader_batch_runtime DESC NULLS LAST,
             _loader_batch_id DESC NULLS LAST, available DESC NULLS LAST) = 1
)
SELECT * FROM onhand
