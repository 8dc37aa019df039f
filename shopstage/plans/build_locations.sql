-- Staged stock locations: newest version rows of each location.
SELECT split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store,
  CAST(id AS VARCHAR) AS id, name, address1, city, zip, province, country, created_at, updated_at,
  country_code, province_code, legacy, active, phone, _loader_user_id, _loader_batch_runtime,
  _loader_batch_id, TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM location_feed
WHERE lower(source_table) LIKE '%storefront%locations'
  AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
