-- Currency-days of non-USD current orders with no rate row.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false)
SELECT currency, CAST(created_at AS DATE) AS order_date, count(*) AS orders
FROM o
WHERE currency <> 'USD' AND NOT EXISTS (
  SELECT 1 FROM exchange_rates r
  WHERE r.to_currency_code = o.currency AND r.date = CAST(o.created_at AS DATE))
GROUP BY ALL
