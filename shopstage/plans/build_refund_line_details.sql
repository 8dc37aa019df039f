-- Staged refund line details: refund lines with the refunded order line, one newest row
-- per raw table, refund, refund line and refunded variant.
WITH src AS (
  SELECT * FROM refund_feed
  WHERE lower(source_table) LIKE '%storefront%refunds'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
), l AS (
  SELECT s.*, x.rli FROM src s LEFT JOIN LATERAL (SELECT unnest(s.refund_line_items) AS rli) x ON TRUE
), m AS (
  SELECT l.*, x.ms FROM l LEFT JOIN LATERAL (SELECT unnest(l.rli.subtotal_set) AS ms) x ON TRUE
), sh AS (
  SELECT m.*, x.sm FROM m LEFT JOIN LATERAL (SELECT unnest(m.ms.shop_money) AS sm) x ON TRUE
), pr AS (
  SELECT sh.*, x.pm FROM sh LEFT JOIN LATERAL (SELECT unnest(sh.ms.presentment_money) AS pm) x ON TRUE
), it AS (
  SELECT pr.*, x.li FROM pr LEFT JOIN LATERAL (SELECT unnest(pr.rli.line_item) AS li) x ON TRUE
), one AS (
  SELECT * FROM it
  QUALIFY row_number() OVER (PARTITION BY source_table, id, rli.id, li.variant_id
    ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC, rli.line_item_id NULLS FIRST,
             rli.quantity NULLS FIRST, rli.subtotal NULLS FIRST, pm.amount NULLS FIRST,
             sm.amount NULLS FIRST, li.id NULLS FIRST) = 1
)
SELECT split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store,
  CAST(id AS VARCHAR) AS refund_id, CAST(order_id AS VARCHAR) AS order_id, created_at, note,
  CAST(user_id AS VARCHAR) AS user_id, processed_at, restock, admin_graphql_api_id,
  COALESCE(CAST(rli.id AS VARCHAR), 'N/A') AS refund_line_items_id,
  rli.quantity AS refund_line_items_quantity,
  COALESCE(CAST(rli.line_item_id AS VARCHAR), 'N/A') AS refund_line_items_line_item_id,
  CAST(rli.location_id AS VARCHAR) AS refund_line_items_location_id,
  rli.restock_type AS refund_line_items_restock_type,
  CAST(rli.subtotal AS DECIMAL(38,9)) AS refund_line_items_subtotal,
  CAST(rli.total_tax AS DECIMAL(38,9)) AS refund_line_items_total_tax,
  pm.amount AS subtotal_set_presentment_amount,
  pm.currency_code AS subtotal_set_presentment_currency_code,
  sm.amount AS subtotal_set_shop_amount, sm.currency_code AS subtotal_set_shop_currency_code,
  CAST(li.id AS VARCHAR) AS line_item_id,
  COALESCE(CAST(li.variant_id AS VARCHAR), 'N/A') AS line_item_variant_id,
  li.title AS line_item_title, li.quantity AS line_item_quantity, li.sku AS line_item_sku,
  li.variant_title AS line_item_variant_title, CAST(li.product_id AS VARCHAR) AS line_item_product_id,
  li.taxable AS line_item_taxable, CAST(li.price AS DECIMAL(38,9)) AS line_item_price,
  CAST(li.total_discount AS DECIMAL(38,9)) AS line_item_total_discount,
  li.vendor AS line_item_vendor,
  CAST(COALESCE(r.value, 1) AS DECIMAL(38,9)) AS exchange_currency_rate,
  COALESCE(r.from_currency_code, pm.currency_code) AS exchange_currency_code,
  _loader_user_id, _loader_batch_runtime, _loader_batch_id,
  TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM one LEFT JOIN exchange_rates r
  ON r.to_currency_code = one.pm.currency_code AND r.date = CAST(one.created_at AS DATE)
