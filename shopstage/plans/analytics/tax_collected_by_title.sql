-- Line-level tax lines and amount per store, currency, month and tax title.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false), lines AS (
  SELECT o.*, li FROM o, LATERAL (SELECT unnest(o.line_items) AS li)
), taxes AS (
  SELECT l.*, tl FROM lines l, LATERAL (SELECT unnest(l.li.tax_lines) AS tl)
)
SELECT brand, store, currency, CAST(date_trunc('month', created_at) AS DATE) AS month,
  tl.title AS title, count(*) AS tax_lines,
  CAST(sum(CAST(tl.price AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS tax_amount
FROM taxes GROUP BY ALL
