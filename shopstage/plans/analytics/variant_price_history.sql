-- Runs of equal price over each variant's appearances in loaded product versions.
WITH v AS (
  SELECT p.source_table, p._loader_batch_runtime, p._loader_batch_id, x.v.id AS variant_id,
    CAST(x.v.price AS DECIMAL(38,9)) AS price, x.v.updated_at AS vu
  FROM product_feed p, LATERAL (SELECT unnest(p.variants) AS v) x
  WHERE lower(p.source_table) LIKE '%storefront%products' AND lower(p.source_table) NOT LIKE 'v1%'
    AND lower(p.source_table) NOT LIKE '%googleanalytics%' AND x.v.id IS NOT NULL
), o AS (
  SELECT *, row_number() OVER (PARTITION BY variant_id ORDER BY _loader_batch_runtime,
      _loader_batch_id, source_table, price NULLS FIRST, vu NULLS FIRST) AS pos
  FROM v
), one AS (
  SELECT * FROM o
  QUALIFY row_number() OVER (PARTITION BY variant_id, _loader_batch_runtime, _loader_batch_id ORDER BY pos) = 1
), f AS (
  SELECT *, lag(price) OVER (PARTITION BY variant_id ORDER BY pos) AS pp,
    row_number() OVER (PARTITION BY variant_id ORDER BY pos) AS rn
  FROM one
), s AS (SELECT * FROM f WHERE rn = 1 OR price IS DISTINCT FROM pp)
SELECT variant_id, _loader_batch_runtime AS first_runtime, price, vu AS valid_from,
  lead(vu) OVER (PARTITION BY variant_id ORDER BY pos) AS valid_to
FROM s
