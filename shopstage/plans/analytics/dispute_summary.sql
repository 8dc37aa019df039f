-- Count and value of current disputes per store, currency, reason and status.
WITH d AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM dispute_feed
  WHERE lower(source_table) LIKE '%storefront%disputes' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
)
SELECT brand, store, currency, reason, status, count(*) AS disputes,
  CAST(sum(CAST(amount AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS amount
FROM d GROUP BY ALL
