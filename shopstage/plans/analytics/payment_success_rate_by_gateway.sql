-- Payment attempts, successes and success rate per gateway and month.
WITH t AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM transaction_feed
  WHERE lower(source_table) LIKE '%storefront%transactions' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE '%tender%'
    AND lower(source_table) NOT LIKE '%balance%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
)
SELECT gateway, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS attempts,
  count(*) FILTER (WHERE status = 'success') AS successes,
  (count(*) FILTER (WHERE status = 'success')) / count(*) AS success_rate
FROM t WHERE test = false AND kind IN ('sale', 'authorization') GROUP BY ALL
