-- Payout fees as a share of gross charges per gateway, currency and month.
WITH b AS (
  SELECT * FROM balance_transaction_feed
  WHERE lower(source_table) LIKE '%storefront%balance_transactions' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), t AS (
  SELECT * FROM transaction_feed
  WHERE lower(source_table) LIKE '%storefront%transactions' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
    AND lower(source_table) NOT LIKE '%tender%' AND lower(source_table) NOT LIKE '%balance%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), g AS (
  SELECT id, gateway FROM t QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_table) = 1
), m AS (
  SELECT g.gateway, b.currency, CAST(date_trunc('month', b.processed_at) AS DATE) AS month,
    CAST(b.amount AS DECIMAL(38,9)) AS amount, CAST(b.fee AS DECIMAL(38,9)) AS fee
  FROM b LEFT JOIN g ON g.id = b.source_id WHERE b.payout_id IS NOT NULL AND b.type = 'charge'
)
SELECT gateway, currency, month, count(*) AS movements,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(38,9)) AS gross, CAST(coalesce(sum(fee), 0) AS DECIMAL(38,9)) AS fees,
  CASE WHEN coalesce(sum(amount), 0) <> 0 THEN CAST(coalesce(sum(fee), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END AS fee_rate
FROM m GROUP BY ALL
