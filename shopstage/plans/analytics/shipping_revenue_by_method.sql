-- Shipping lines, price and discounted price per store, currency and method title.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false)
SELECT brand, store, currency, sl.title AS title, count(*) AS shipping_lines,
  CAST(sum(CAST(sl.price AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS price,
  CAST(sum(CAST(sl.discounted_price AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS discounted_price
FROM o, LATERAL (SELECT unnest(o.shipping_lines) AS sl)
GROUP BY ALL
