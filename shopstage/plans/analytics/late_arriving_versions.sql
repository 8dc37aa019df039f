-- Order versions loaded more than 30 days after their update, per store.
WITH src AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
)
SELECT brand, store, count(*) AS rows,
  count(*) FILTER (WHERE _loader_batch_runtime - epoch_ms(updated_at) > 2592000000) AS late_rows,
  CAST(floor(max(_loader_batch_runtime - epoch_ms(updated_at)) / 86400000) AS BIGINT) AS max_delay_days
FROM src GROUP BY ALL
