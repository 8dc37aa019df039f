-- Refunds, refunded amount and share of orders refunded per store, month and note.
WITH cur AS (
  SELECT * FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM cur WHERE test = false
), homes AS (
  SELECT id, brand, store, currency FROM o QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_table) = 1
), cr AS (
  SELECT *, list_sum(list_transform(refund_line_items, lambda x: x.subtotal)) AS subtotal FROM refund_feed
  WHERE lower(source_table) LIKE '%storefront%refunds' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loader_batch_runtime DESC,
                             _loader_batch_id DESC, source_table) = 1
), r AS (
  SELECT h.brand, h.store, h.currency, CAST(date_trunc('month', cr.created_at) AS DATE) AS month,
    nullif(trim(regexp_replace(lower(cr.note), '[ \t\r\n]+', ' ', 'g')), '') AS category, cr.order_id, cr.subtotal
  FROM cr JOIN homes h ON h.id = cr.order_id
), placed AS (
  SELECT brand, store, currency, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS n FROM o GROUP BY ALL
)
SELECT r.brand, r.store, r.currency, r.month, r.category, count(*) AS refunds,
  CAST(coalesce(sum(r.subtotal), 0) AS DECIMAL(38,9)) AS refunded,
  count(DISTINCT r.order_id) / any_value(p.n) AS refund_rate
FROM r LEFT JOIN placed p ON p.brand IS NOT DISTINCT FROM r.brand AND p.store IS NOT DISTINCT FROM r.store
  AND p.currency IS NOT DISTINCT FROM r.currency AND p.month IS NOT DISTINCT FROM r.month
GROUP BY r.brand, r.store, r.currency, r.month, r.category
