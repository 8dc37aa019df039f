-- Staged payment transactions: one newest row per raw table and transaction, with one
-- exchange rate per currency and day of processing.
WITH src AS (
  SELECT * FROM transaction_feed
  WHERE lower(source_table) LIKE '%storefront%transactions'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%tender%' AND lower(source_table) NOT LIKE '%balance%'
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
  CAST(id AS VARCHAR) AS id, CAST(order_id AS VARCHAR) AS order_id, kind, gateway, status,
  created_at, test, "authorization", parent_id, processed_at, source_name,
  CAST(amount AS DECIMAL(38,9)) AS amount, currency, payment_id, admin_graphql_api_id, message,
  error_code, CAST(user_id AS VARCHAR) AS user_id, CAST(location_id AS VARCHAR) AS location_id,
  CAST(device_id AS VARCHAR) AS device_id,
  CAST(COALESCE(rate_value, 1) AS DECIMAL(38,9)) AS exchange_currency_rate,
  COALESCE(rate_from, currency) AS exchange_currency_code,
  _loader_user_id, _loader_batch_runtime, _loader_batch_id,
  TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM newest n LEFT JOIN rate1 r ON r.to_currency_code = n.currency AND r.date = CAST(n.processed_at AS DATE)
