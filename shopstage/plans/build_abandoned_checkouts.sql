-- Staged abandoned checkouts: one newest row per raw table and checkout (greatest
-- runtime, then batch id), with one exchange rate per currency and day.
WITH src AS (
  SELECT * FROM checkout_feed
  WHERE lower(source_table) LIKE '%storefront%abandoned_checkouts'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
), newest AS (
  SELECT * FROM src
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), rate1 AS (
  SELECT to_currency_code, date, min(from_currency_code) AS rate_from,
         arg_min(value, from_currency_code) AS rate_value
  FROM exchange_rates GROUP BY ALL
)
SELECT split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store,
  CAST(id AS VARCHAR) AS id, token, cart_token, email, buyer_accepts_marketing, created_at,
  updated_at, taxes_included, total_weight, currency, customer_locale, name,
  abandoned_checkout_url, source_name, presentment_currency,
  CAST(total_discounts AS DECIMAL(38,9)) AS total_discounts,
  CAST(total_line_items_price AS DECIMAL(38,9)) AS total_line_items_price,
  CAST(total_price AS DECIMAL(38,9)) AS total_price, CAST(total_tax AS DECIMAL(38,9)) AS total_tax,
  CAST(subtotal_price AS DECIMAL(38,9)) AS subtotal_price, landing_site, referring_site, gateway,
  completed_at,
  CAST(COALESCE(rate_value, 1) AS DECIMAL(38,9)) AS exchange_currency_rate,
  COALESCE(rate_from, currency) AS exchange_currency_code,
  _loader_user_id, _loader_batch_runtime, _loader_batch_id,
  TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM newest n LEFT JOIN rate1 r ON r.to_currency_code = n.currency AND r.date = CAST(n.updated_at AS DATE)
