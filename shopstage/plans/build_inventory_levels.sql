-- Staged stock levels: per raw table and item, the rows of the earliest runtime and,
-- within it, the greatest batch id.
WITH src AS (
  SELECT * FROM inventory_level_feed
  WHERE lower(source_table) LIKE '%storefront%inventory_levels'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
), first_run AS (
  SELECT * FROM src
  QUALIFY _loader_batch_runtime = min(_loader_batch_runtime) OVER (PARTITION BY source_table, inventory_item_id)
), first_batch AS (
  SELECT * FROM first_run
  QUALIFY _loader_batch_id = max(_loader_batch_id) OVER (PARTITION BY source_table, inventory_item_id)
)
SELECT split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store,
  CAST(inventory_item_id AS VARCHAR) AS inventory_item_id,
  CAST(location_id AS VARCHAR) AS location_id, available AS inventory_levels_available,
  updated_at, admin_graphql_api_id, _loader_user_id, _loader_batch_runtime, _loader_batch_id,
  TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM first_batch
