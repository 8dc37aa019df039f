-- Staged discount allocations: newest order versions x line x allocated discount, with
-- the allocation's shop and presentment amounts.
WITH src AS (
  SELECT * FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
    AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%storefront%fulfillment_orders'
), newest AS (
  SELECT * FROM src
  QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
), lines AS (
  SELECT n.*, l.li FROM newest n LEFT JOIN LATERAL (SELECT unnest(n.line_items) AS li) l ON TRUE
), allocs AS (
  SELECT l.*, a.da FROM lines l LEFT JOIN LATERAL (SELECT unnest(l.li.discount_allocations) AS da) a ON TRUE
), sets AS (
  SELECT a.*, s.ms FROM allocs a LEFT JOIN LATERAL (SELECT unnest(a.da.amount_set) AS ms) s ON TRUE
), shop AS (
  SELECT s.*, m.sm FROM sets s LEFT JOIN LATERAL (SELECT unnest(s.ms.shop_money) AS sm) m ON TRUE
), pres AS (
  SELECT s.*, m.pm FROM shop s LEFT JOIN LATERAL (SELECT unnest(s.ms.presentment_money) AS pm) m ON TRUE
), rated AS (
  SELECT f.*, r.value AS rate_value, r.from_currency_code AS rate_from
  FROM pres f LEFT JOIN exchange_rates r
    ON r.to_currency_code = f.currency AND r.date = CAST(f.created_at AS DATE)
)
SELECT split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store,
  COALESCE(CAST(id AS VARCHAR), 'N/A') AS id, admin_graphql_api_id, browser_ip,
  buyer_accepts_marketing, cart_token, CAST(checkout_id AS VARCHAR) AS checkout_id, confirmed,
  contact_email, created_at, currency,
  CAST(current_total_price AS DECIMAL(38,9)) AS current_total_price,
  COALESCE(email, 'N/A') AS email, financial_status, gateway, landing_site, name, number,
  order_number, phone, presentment_currency, processed_at, referring_site, source_name,
  CAST(subtotal_price AS DECIMAL(38,9)) AS subtotal_price, tags, taxes_included, test, token,
  CAST(total_discounts AS DECIMAL(38,9)) AS total_discounts,
  CAST(total_line_items_price AS DECIMAL(38,9)) AS total_line_items_price,
  CAST(total_price AS DECIMAL(38,9)) AS total_price,
  CAST(total_tax AS DECIMAL(38,9)) AS total_tax, total_weight, updated_at, customer_locale,
  note, closed_at, fulfillment_status, CAST(location_id AS VARCHAR) AS location_id,
  cancel_reason, cancelled_at, CAST(user_id AS VARCHAR) AS user_id,
  CAST(li.id AS VARCHAR) AS line_items_id,
  CAST(da.amount AS DECIMAL(38,9)) AS discount_allocations_amount,
  da.discount_application_index AS discount_application_index,
  CAST(sm.amount AS DECIMAL(38,9)) AS amount_set_shop_money_amount,
  sm.currency_code AS amount_set_shop_money_currency_code,
  CAST(pm.amount AS DECIMAL(38,9)) AS amount_set_presentment_money_amount,
  pm.currency_code AS amount_set_presentment_money_currency_code,
  CAST(COALESCE(rate_value, 1) AS DECIMAL(38,9)) AS exchange_currency_rate,
  COALESCE(rate_from, currency) AS exchange_currency_code,
  _loader_user_id, _loader_batch_runtime, _loader_batch_id,
  TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM rated
