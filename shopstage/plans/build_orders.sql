-- Staged orders: newest version of each raw order, one row per discount code, with the
-- exchange rate of the order's creation day and the run stamps.
WITH src AS (
  SELECT * FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
    AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%storefront%fulfillment_orders'
), newest AS (
  SELECT * FROM src
  QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
), flat AS (
  SELECT n.*, d.dc FROM newest n LEFT JOIN LATERAL (SELECT unnest(n.discount_codes) AS dc) d ON TRUE
), rated AS (
  SELECT f.*, r.value AS rate_value, r.from_currency_code AS rate_from
  FROM flat f LEFT JOIN exchange_rates r
    ON r.to_currency_code = f.currency AND r.date = CAST(f.created_at AS DATE)
)
SELECT split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store,
  id AS order_id, admin_graphql_api_id, browser_ip, buyer_accepts_marketing, cart_token,
  CAST(checkout_id AS VARCHAR) AS checkout_id, confirmed, contact_email, created_at, currency,
  CAST(current_total_price AS DECIMAL(38,9)) AS current_total_price, email, financial_status,
  gateway, landing_site, name, number, order_number, phone, presentment_currency, processed_at,
  referring_site, source_name, CAST(subtotal_price AS DECIMAL(38,9)) AS subtotal_price, tags,
  taxes_included, test, token, CAST(total_discounts AS DECIMAL(38,9)) AS total_discounts,
  CAST(total_line_items_price AS DECIMAL(38,9)) AS total_line_items_price,
  CAST(total_price AS DECIMAL(38,9)) AS total_price, CAST(total_tax AS DECIMAL(38,9)) AS total_tax,
  total_weight, updated_at, customer_locale, note, closed_at, fulfillment_status,
  CAST(location_id AS VARCHAR) AS location_id, cancel_reason, cancelled_at,
  CAST(user_id AS VARCHAR) AS user_id,
  dc.code AS discount_code, dc.amount AS discount_amount, dc.type AS discount_type,
  CAST(COALESCE(rate_value, 1) AS DECIMAL(38,9)) AS exchange_currency_rate,
  COALESCE(rate_from, currency) AS exchange_currency_code,
  _loader_user_id, _loader_batch_runtime, _loader_batch_id,
  TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM rated
