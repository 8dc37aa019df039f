-- Top ten variants by line revenue per store and month.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false), agg AS (
  SELECT brand, store, CAST(date_trunc('month', created_at) AS DATE) AS month,
    li.variant_id AS variant_id,
    CAST(sum(CAST(li.price AS DECIMAL(38,9)) * li.quantity) AS DECIMAL(38,9)) AS revenue,
    CAST(sum(li.quantity) AS BIGINT) AS units
  FROM o, LATERAL (SELECT unnest(o.line_items) AS li)
  WHERE li.variant_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY brand, store, month
                 ORDER BY revenue DESC NULLS LAST, variant_id) AS BIGINT) AS rank FROM agg
)
SELECT brand, store, month, rank, variant_id, revenue, units FROM ranked WHERE rank <= 10
