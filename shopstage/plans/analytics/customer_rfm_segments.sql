-- Recency, frequency and USD monetary value per customer, scored into quintiles.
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
), c AS (
  SELECT o.customer[1].id AS customer_id, o.created_at,
    CAST(CAST(o.total_price AS DECIMAL(38,9)) AS DOUBLE)
      * CAST(CASE WHEN o.currency = 'USD' THEN 1 ELSE u.rate END AS DOUBLE) AS usd
  FROM o LEFT JOIN usd u ON u.to_currency_code = o.currency AND u.date = CAST(o.created_at AS DATE)
  WHERE o.customer[1].id IS NOT NULL
), p AS (
  SELECT customer_id, CAST(DATE '2025-07-03' - CAST(max(created_at) AS DATE) AS BIGINT) AS recency_days,
    count(*) AS frequency, sum(coalesce(usd, 0.0)) AS monetary
  FROM c GROUP BY ALL
), n AS (SELECT count(*) AS n FROM p)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS BIGINT) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS BIGINT) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS BIGINT) AS m_score
FROM p, n
