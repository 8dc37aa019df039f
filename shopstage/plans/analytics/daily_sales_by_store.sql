-- Daily order count, units, gross line sales, discounts, tax and totals per store.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false), lines AS (
  SELECT o.source_table, o.id, sum(li.quantity) AS units,
         sum(CAST(li.price AS DECIMAL(38,9)) * li.quantity) AS gross
  FROM o, LATERAL (SELECT unnest(o.line_items) AS li) GROUP BY ALL
)
SELECT brand, store, currency, CAST(created_at AS DATE) AS order_date, count(*) AS orders,
  CAST(coalesce(sum(l.units), 0) AS BIGINT) AS units, CAST(sum(l.gross) AS DECIMAL(38,9)) AS gross_sales,
  CAST(sum(CAST(total_discounts AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS discounts,
  CAST(sum(CAST(total_tax AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS tax,
  CAST(sum(CAST(total_price AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS total_sales
FROM o LEFT JOIN lines l ON l.source_table = o.source_table AND l.id = o.id
GROUP BY ALL
