-- Staged balance movements: all rows of each record's newest runtime, with every
-- matching exchange rate of the processing day.
WITH src AS (
  SELECT * FROM balance_transaction_feed
  WHERE lower(source_table) LIKE '%storefront%balance_transactions'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
), newest AS (
  SELECT * FROM src
  QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
)
SELECT split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store,
  CAST(id AS VARCHAR) AS id, type, test, CAST(payout_id AS VARCHAR) AS payout_id, payout_status,
  currency, CAST(amount AS DECIMAL(38,9)) AS amount, CAST(fee AS DECIMAL(38,9)) AS fee,
  CAST(net AS DECIMAL(38,9)) AS net, CAST(source_id AS VARCHAR) AS source_id, source_type,
  processed_at, CAST(source_order_id AS VARCHAR) AS source_order_id,
  CAST(source_order_transaction_id AS VARCHAR) AS source_order_transaction_id,
  CAST(COALESCE(r.value, 1) AS DECIMAL(38,9)) AS exchange_currency_rate,
  COALESCE(r.from_currency_code, currency) AS exchange_currency_code,
  _loader_user_id, _loader_batch_runtime, _loader_batch_id,
  TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM newest n LEFT JOIN exchange_rates r
  ON r.to_currency_code = n.currency AND r.date = CAST(n.processed_at AS DATE)
