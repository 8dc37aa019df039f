-- Runs of equal (financial_status, fulfillment_status) over each order's loaded versions.
WITH src AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
), v AS (
  SELECT * FROM src
  QUALIFY row_number() OVER (PARTITION BY source_table, id, _loader_batch_runtime
                             ORDER BY _loader_batch_id DESC) = 1
), f AS (
  SELECT *, lag(financial_status) OVER w AS pf, lag(fulfillment_status) OVER w AS pu,
         row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY source_table, id ORDER BY _loader_batch_runtime)
), s AS (
  SELECT * FROM f
  WHERE rn = 1 OR financial_status IS DISTINCT FROM pf OR fulfillment_status IS DISTINCT FROM pu
)
SELECT brand, store, id AS order_id, _loader_batch_runtime AS first_runtime, financial_status,
  fulfillment_status, updated_at AS valid_from,
  lead(updated_at) OVER w AS valid_to, lead(_loader_batch_runtime) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY source_table, id ORDER BY _loader_batch_runtime)
