-- Units sold and refunded per variant, and their ratio.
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
), sold AS (
  SELECT li.variant_id AS variant_id, sum(li.quantity) AS sold
  FROM o, LATERAL (SELECT unnest(o.line_items) AS li) GROUP BY ALL
), rl AS (
  SELECT rli FROM cr, LATERAL (SELECT unnest(cr.refund_line_items) AS rli)
), refunded AS (
  SELECT li.variant_id AS variant_id, sum(rl.rli.quantity) AS refunded
  FROM rl, LATERAL (SELECT unnest(rl.rli.line_item) AS li) GROUP BY ALL
), j AS (
  SELECT coalesce(s.variant_id, r.variant_id) AS variant_id,
         CAST(coalesce(s.sold, 0) AS BIGINT) AS units_sold,
         CAST(coalesce(r.refunded, 0) AS BIGINT) AS units_refunded
  FROM sold s FULL OUTER JOIN refunded r ON s.variant_id = r.variant_id
)
SELECT variant_id, units_sold, units_refunded,
  CASE WHEN units_sold <> 0 THEN units_refunded / units_sold END AS refund_rate
FROM j WHERE variant_id IS NOT NULL AND (units_sold > 0 OR units_refunded > 0)
