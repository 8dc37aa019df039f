-- Share of each first-order month's customers ordering in each later month.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false), m AS (
  SELECT DISTINCT o.customer[1].id AS customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month
  FROM o WHERE o.customer[1].id IS NOT NULL
), f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY ALL),
a AS (
  SELECT f.cohort_month,
    CAST((year(m.month) - year(f.cohort_month)) * 12 + month(m.month) - month(f.cohort_month) AS BIGINT) AS month_offset,
    count(*) AS active_customers
  FROM m JOIN f USING (customer_id) GROUP BY ALL
)
SELECT a.cohort_month, month_offset, cohort_size, active_customers,
  active_customers / cohort_size AS retention
FROM a JOIN s USING (cohort_month)
