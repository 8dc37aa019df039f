-- Variant pairs in the sets of at least 20 current orders, with their support.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false), sets AS (
  SELECT DISTINCT o.source_table, o.id, li.variant_id AS v
  FROM o, LATERAL (SELECT unnest(o.line_items) AS li) WHERE li.variant_id IS NOT NULL
), baskets AS (SELECT count(*) AS n FROM (SELECT DISTINCT source_table, id FROM sets))
SELECT a.v AS variant_a, b.v AS variant_b, count(*) AS orders, count(*) / any_value(baskets.n) AS support
FROM sets a JOIN sets b ON a.source_table = b.source_table AND a.id = b.id AND a.v < b.v, baskets
GROUP BY a.v, b.v HAVING count(*) >= 20
