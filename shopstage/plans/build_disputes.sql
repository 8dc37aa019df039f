-- Staged disputes: newest version rows, with the rate of the day each was finalized.
WITH src AS (
  SELECT * FROM dispute_feed
  WHERE lower(source_table) LIKE '%storefront%disputes'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
), newest AS (
  SELECT * FROM src
  QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
)
SELECT split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store,
  CAST(id AS VARCHAR) AS id, CAST(order_id AS VARCHAR) AS order_id, type, amount, currency,
  reason, network_reason_code, status, evidence_due_by, evidence_sent_on, finalized_on,
  initiated_at,
  CAST(COALESCE(r.value, 1) AS DECIMAL(38,9)) AS exchange_currency_rate,
  COALESCE(r.from_currency_code, currency) AS exchange_currency_code,
  _loader_user_id, _loader_batch_runtime, _loader_batch_id,
  TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM newest n LEFT JOIN exchange_rates r
  ON r.to_currency_code = n.currency AND r.date = CAST(n.finalized_on AS DATE)
