-- Staged note attributes: discount codes x note attributes of every order version, then
-- the newest runtime per raw table, order and attribute name; money stays text.
WITH src AS (
  SELECT * FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
    AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%storefront%fulfillment_orders'
), codes AS (
  SELECT s.*, d.dc FROM src s LEFT JOIN LATERAL (SELECT unnest(s.discount_codes) AS dc) d ON TRUE
), attrs AS (
  SELECT c.*, a.na FROM codes c LEFT JOIN LATERAL (SELECT unnest(c.note_attributes) AS na) a ON TRUE
), newest AS (
  SELECT * FROM attrs
  QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id, na.name)
), rated AS (
  SELECT f.*, r.value AS rate_value, r.from_currency_code AS rate_from
  FROM newest f LEFT JOIN exchange_rates r
    ON r.to_currency_code = f.currency AND r.date = CAST(f.created_at AS DATE)
)
SELECT split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store,
  CAST(id AS VARCHAR) AS order_id, admin_graphql_api_id, browser_ip, buyer_accepts_marketing,
  cart_token, CAST(checkout_id AS VARCHAR) AS checkout_id, confirmed, contact_email, created_at,
  currency, current_total_price, email, financial_status, gateway, landing_site, name, number,
  order_number, phone, presentment_currency, processed_at, referring_site, source_name,
  subtotal_price, tags, taxes_included, test, token, total_discounts, total_line_items_price,
  total_price, total_tax, total_weight, updated_at, customer_locale, note, closed_at,
  fulfillment_status, CAST(location_id AS VARCHAR) AS location_id, cancel_reason, cancelled_at,
  CAST(user_id AS VARCHAR) AS user_id,
  dc.code AS discount_code, dc.amount AS discount_amount, dc.type AS discount_type,
  na.name AS note_attributes_name, na.value AS note_attributes_value,
  CAST(COALESCE(rate_value, 1) AS DECIMAL(38,9)) AS exchange_currency_rate,
  COALESCE(rate_from, currency) AS exchange_currency_code,
  _loader_user_id, _loader_batch_runtime, _loader_batch_id,
  TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM rated
