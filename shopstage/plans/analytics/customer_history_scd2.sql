-- Runs of equal (email, state, tags, accepts_marketing) over each customer's versions.
WITH src AS (
  SELECT * REPLACE (lower(trim(email)) AS email),
    split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM customer_feed
  WHERE lower(source_table) LIKE '%storefront%customers' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
), v AS (
  SELECT * FROM src
  QUALIFY row_number() OVER (PARTITION BY source_table, id, _loader_batch_runtime
                             ORDER BY _loader_batch_id DESC) = 1
), f AS (
  SELECT *, lag(email) OVER w AS pe, lag(state) OVER w AS ps, lag(tags) OVER w AS pt,
         lag(accepts_marketing) OVER w AS pa, row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY source_table, id ORDER BY _loader_batch_runtime)
), s AS (
  SELECT * FROM f
  WHERE rn = 1 OR email IS DISTINCT FROM pe OR state IS DISTINCT FROM ps
     OR tags IS DISTINCT FROM pt OR accepts_marketing IS DISTINCT FROM pa
)
SELECT brand, store, id AS customer_id, _loader_batch_runtime AS first_runtime, email, state, tags,
  accepts_marketing, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
  lead(_loader_batch_runtime) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY source_table, id ORDER BY _loader_batch_runtime)
