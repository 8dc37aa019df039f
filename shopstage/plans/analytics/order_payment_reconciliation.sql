-- Each current order's total against captured payments and refunded amounts.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false), t AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM transaction_feed
  WHERE lower(source_table) LIKE '%storefront%transactions' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE '%tender%'
    AND lower(source_table) NOT LIKE '%balance%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), cr AS (
  SELECT * FROM refund_feed
  WHERE lower(source_table) LIKE '%storefront%refunds' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loader_batch_runtime DESC,
                             _loader_batch_id DESC, source_table) = 1
), cap AS (
  SELECT order_id, sum(CAST(amount AS DECIMAL(38,9))) AS captured FROM t
  WHERE status = 'success' AND kind IN ('sale', 'capture') GROUP BY ALL
), ref AS (
  SELECT cr.order_id, sum(CAST(x.tx.amount AS DECIMAL(38,9))) AS refunded
  FROM cr, LATERAL (SELECT unnest(cr.transactions) AS tx) x WHERE x.tx.status = 'success' GROUP BY ALL
)
SELECT o.brand, o.store, o.id AS order_id, o.currency,
  CAST(o.total_price AS DECIMAL(38,9)) AS total_price,
  CAST(coalesce(cap.captured, 0) AS DECIMAL(38,9)) AS captured,
  CAST(coalesce(ref.refunded, 0) AS DECIMAL(38,9)) AS refunded,
  CAST(CAST(o.total_price AS DECIMAL(38,9)) - coalesce(cap.captured, 0) AS DECIMAL(38,9)) AS difference
FROM o LEFT JOIN cap ON cap.order_id = o.id LEFT JOIN ref ON ref.order_id = o.id
