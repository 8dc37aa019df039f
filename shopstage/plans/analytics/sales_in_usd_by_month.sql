-- Monthly order totals converted to US dollars at each creation day's rate.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false), usd AS (
  SELECT to_currency_code, date, max(value) AS rate FROM exchange_rates
  WHERE from_currency_code = 'USD' GROUP BY ALL
), conv AS (
  SELECT o.*, CASE WHEN o.currency = 'USD' THEN 1 ELSE u.rate END AS r
  FROM o LEFT JOIN usd u ON u.to_currency_code = o.currency AND u.date = CAST(o.created_at AS DATE)
)
SELECT brand, store, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS orders,
  count(*) FILTER (WHERE r IS NULL) AS unconverted_orders,
  CAST(coalesce(sum(CAST(total_price AS DECIMAL(38,9)) * r) FILTER (WHERE r IS NOT NULL), 0) AS DOUBLE) AS total_usd
FROM conv GROUP BY ALL
