-- Monthly gross sales, refunded amounts and net sales per store and currency.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false), cr AS (
  SELECT * FROM refund_feed
  WHERE lower(source_table) LIKE '%storefront%refunds' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loader_batch_runtime DESC,
                             _loader_batch_id DESC, source_table) = 1
), homes AS (
  SELECT id, brand, store, currency FROM o
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_table) = 1
), rsum AS (
  SELECT cr.order_id, cr.created_at, sum(rli.subtotal) AS refunded
  FROM cr LEFT JOIN LATERAL (SELECT unnest(cr.refund_line_items) AS rli) x ON TRUE GROUP BY ALL
), g AS (
  SELECT brand, store, currency, CAST(date_trunc('month', created_at) AS DATE) AS month,
         sum(CAST(total_price AS DECIMAL(38,9))) AS gross, NULL AS refunded
  FROM o GROUP BY ALL
), r AS (
  SELECT h.brand, h.store, h.currency, CAST(date_trunc('month', rsum.created_at) AS DATE) AS month,
         NULL AS gross, sum(rsum.refunded) AS refunded
  FROM rsum JOIN homes h ON h.id = rsum.order_id GROUP BY ALL
), u AS (SELECT * FROM g UNION ALL SELECT * FROM r)
SELECT brand, store, currency, month,
  CAST(coalesce(sum(gross), 0) AS DECIMAL(38,9)) AS gross,
  CAST(coalesce(sum(refunded), 0) AS DECIMAL(38,9)) AS refunded,
  CAST(coalesce(sum(gross), 0) - coalesce(sum(refunded), 0) AS DECIMAL(38,9)) AS net
FROM u GROUP BY ALL
