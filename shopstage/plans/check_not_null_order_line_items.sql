-- Null counts of the declared not-null columns of the staged order lines.
WITH src AS (
  SELECT * FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
    AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%storefront%fulfillment_orders'
), newest AS (
  SELECT * FROM src
  QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
), rates AS (SELECT to_currency_code, date FROM exchange_rates), lines AS (
  SELECT n.*, x.li FROM newest n LEFT JOIN LATERAL (SELECT unnest(n.line_items) AS li) x ON TRUE
), ba AS (
  SELECT l.*, x.b FROM lines l LEFT JOIN LATERAL (SELECT unnest(l.billing_address) AS b) x ON TRUE
), sa AS (
  SELECT b.*, x.s FROM ba b LEFT JOIN LATERAL (SELECT unnest(b.shipping_address) AS s) x ON TRUE
), t AS (
  SELECT split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store,
    coalesce(CAST(id AS VARCHAR), 'N/A') AS order_id, created_at, coalesce(email, 'N/A') AS email,
    order_number, processed_at, updated_at, CAST(li.id AS VARCHAR) AS line_items_id,
    CAST(li.variant_id AS VARCHAR) AS line_items_variant_id
  FROM sa LEFT JOIN rates r ON r.to_currency_code = sa.currency AND r.date = CAST(sa.created_at AS DATE)
), c AS (
  SELECT 'brand' AS column_name, count(*) FILTER (WHERE brand IS NULL) AS failing_rows, 1 AS o FROM t
  UNION ALL SELECT 'store', count(*) FILTER (WHERE store IS NULL), 2 FROM t
  UNION ALL SELECT 'order_id', count(*) FILTER (WHERE order_id IS NULL), 3 FROM t
  UNION ALL SELECT 'created_at', count(*) FILTER (WHERE created_at IS NULL), 4 FROM t
  UNION ALL SELECT 'email', count(*) FILTER (WHERE email IS NULL), 5 FROM t
  UNION ALL SELECT 'order_number', count(*) FILTER (WHERE order_number IS NULL), 6 FROM t
  UNION ALL SELECT 'processed_at', count(*) FILTER (WHERE processed_at IS NULL), 7 FROM t
  UNION ALL SELECT 'updated_at', count(*) FILTER (WHERE updated_at IS NULL), 8 FROM t
  UNION ALL SELECT 'line_items_id', count(*) FILTER (WHERE line_items_id IS NULL), 9 FROM t
  UNION ALL SELECT 'line_items_variant_id', count(*) FILTER (WHERE line_items_variant_id IS NULL), 10 FROM t
)
SELECT column_name, failing_rows, failing_rows = 0 AS passed FROM c
