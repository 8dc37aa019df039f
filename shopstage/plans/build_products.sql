-- Staged products: newest version rows of each product, one row per variant.
WITH src AS (
  SELECT * FROM product_feed
  WHERE lower(source_table) LIKE '%storefront%products'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
  QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
), flat AS (
  SELECT s.*, x.v FROM src s LEFT JOIN LATERAL (SELECT unnest(s.variants) AS v) x ON TRUE
)
SELECT split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store,
  CAST(id AS VARCHAR) AS id, title, body_html, vendor, product_type, created_at, handle,
  updated_at, published_at, published_scope, tags, admin_graphql_api_id,
  CAST(v.id AS VARCHAR) AS variant_id,
  COALESCE(CAST(v.product_id AS VARCHAR), 'N/A') AS variants_product_id,
  v.title AS variants_title, CAST(v.price AS DECIMAL(38,9)) AS variants_price,
  COALESCE(v.sku, 'N/A') AS variants_sku, v.position AS variants_position,
  v.inventory_policy AS variants_inventory_policy,
  v.fulfillment_service AS variants_fulfillment_service,
  v.inventory_management AS variants_inventory_management, v.option1 AS variants_option1,
  v.created_at AS variants_created_at, v.updated_at AS variants_updated_at,
  v.taxable AS variants_taxable, v.barcode AS variants_barcode, v.grams AS variants_grams,
  v.image_id AS variants_image_id, v.weight AS variants_weight,
  v.weight_unit AS variants_weight_unit, v.inventory_item_id AS variants_inventory_item_id,
  v.inventory_quantity AS variants_inventory_quantity,
  v.old_inventory_quantity AS variants_old_inventory_quantity, template_suffix, status,
  _loader_user_id, _loader_batch_runtime, _loader_batch_id,
  TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM flat
