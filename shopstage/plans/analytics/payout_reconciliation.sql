-- Balance movements summed per payout, latest status and amount-fee-net mismatches.
WITH b AS (
  SELECT *, CAST(amount AS DECIMAL(38,9)) AS a, CAST(fee AS DECIMAL(38,9)) AS f,
    CAST(net AS DECIMAL(38,9)) AS n
  FROM balance_transaction_feed
  WHERE lower(source_table) LIKE '%storefront%balance_transactions' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), s AS (
  SELECT payout_id, payout_status AS last_status FROM b WHERE payout_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payout_id ORDER BY processed_at DESC NULLS LAST, id DESC NULLS LAST) = 1
)
SELECT b.payout_id, count(*) AS movements, CAST(sum(a) AS DECIMAL(38,9)) AS amount,
  CAST(sum(f) AS DECIMAL(38,9)) AS fee, CAST(sum(n) AS DECIMAL(38,9)) AS net,
  any_value(s.last_status) AS payout_status, count(*) FILTER (WHERE a - f <> n) AS mismatched
FROM b JOIN s USING (payout_id) GROUP BY b.payout_id
