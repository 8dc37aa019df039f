-- Repeated declared unique keys of the staged orders, order lines and note attributes.
WITH src AS (
  SELECT * FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
    AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%storefront%fulfillment_orders'
), newest AS (
  SELECT * FROM src
  QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
), rates AS (SELECT to_currency_code, date FROM exchange_rates), orders AS (
  SELECT n.id AS order_id
  FROM newest n LEFT JOIN LATERAL (SELECT unnest(n.discount_codes) AS dc) x ON TRUE
  LEFT JOIN rates r ON r.to_currency_code = n.currency AND r.date = CAST(n.created_at AS DATE)
), lines AS (
  SELECT coalesce(CAST(n.id AS VARCHAR), 'N/A') AS order_id, CAST(x.li.id AS VARCHAR) AS line_items_id
  FROM newest n LEFT JOIN LATERAL (SELECT unnest(n.line_items) AS li) x ON TRUE
  LEFT JOIN LATERAL (SELECT unnest(n.billing_address) AS b) y ON TRUE
  LEFT JOIN LATERAL (SELECT unnest(n.shipping_address) AS s) z ON TRUE
  LEFT JOIN rates r ON r.to_currency_code = n.currency AND r.date = CAST(n.created_at AS DATE)
), notes_all AS (
  SELECT s.*, x.dc, y.na FROM src s
  LEFT JOIN LATERAL (SELECT unnest(s.discount_codes) AS dc) x ON TRUE
  LEFT JOIN LATERAL (SELECT unnest(s.note_attributes) AS na) y ON TRUE
), notes AS (
  SELECT CAST(n.id AS VARCHAR) AS order_id FROM (
    SELECT * FROM notes_all
    QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id, na.name)
  ) n LEFT JOIN rates r ON r.to_currency_code = n.currency AND r.date = CAST(n.created_at AS DATE)
), g AS (
  SELECT 'orders' AS entity, 'order_id' AS key_columns, count(*) AS n FROM orders GROUP BY order_id
  UNION ALL
  SELECT 'order_line_items', 'order_id, line_items_id', count(*) FROM lines GROUP BY order_id, line_items_id
  UNION ALL
  SELECT 'order_note_attributes', 'order_id', count(*) FROM notes GROUP BY order_id
), e AS (
  SELECT * FROM (VALUES ('orders', 'order_id'), ('order_line_items', 'order_id, line_items_id'),
                        ('order_note_attributes', 'order_id')) v(entity, key_columns)
)
SELECT e.entity, e.key_columns, count(g.n) AS duplicate_keys,
  CAST(coalesce(sum(g.n), 0) AS BIGINT) AS rows_in_duplicates
FROM e LEFT JOIN g ON g.entity = e.entity AND g.n > 1
GROUP BY e.entity, e.key_columns
