-- Orders, discount amount and order revenue per normalized discount code and store.
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false), codes AS (
  SELECT o.brand, o.store, o.currency, o.source_table, o.id, o.total_price,
         upper(trim(dc.code)) AS code, dc.amount
  FROM o, LATERAL (SELECT unnest(o.discount_codes) AS dc)
), per_order AS (
  SELECT brand, store, currency, code, source_table, id,
         sum(CAST(amount AS DECIMAL(38,9))) AS amt, any_value(CAST(total_price AS DECIMAL(38,9))) AS total
  FROM codes WHERE code IS NOT NULL AND code <> '' GROUP BY ALL
)
SELECT brand, store, currency, code, count(*) AS orders,
  CAST(sum(amt) AS DECIMAL(38,9)) AS discount_amount, CAST(sum(total) AS DECIMAL(38,9)) AS order_revenue
FROM per_order GROUP BY ALL
