-- Staged order fulfillments: newest order versions x fulfillment x receipt x fulfilled line.
WITH src AS (
  SELECT * FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
    AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%storefront%fulfillment_orders'
), newest AS (
  SELECT * FROM src
  QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
), flat AS (
  SELECT n.*, fu, rc, fl FROM newest n
  LEFT JOIN LATERAL (SELECT unnest(n.fulfillments) AS fu) x_fu ON TRUE
  LEFT JOIN LATERAL (SELECT unnest(fu.receipt) AS rc) x_rc ON TRUE
  LEFT JOIN LATERAL (SELECT unnest(fu.line_items) AS fl) x_fl ON TRUE
), rated AS (
  SELECT f.*, r.value AS rate_value, r.from_currency_code AS rate_from
  FROM flat f LEFT JOIN exchange_rates r
    ON r.to_currency_code = f.currency AND r.date = CAST(f.created_at AS DATE)
)
SELECT split_part(source_table, '_', 1) AS brand,
  split_part(source_table, '_', 2) AS store,
  CAST(id AS VARCHAR) AS order_id,
  admin_graphql_api_id AS admin_graphql_api_id,
  browser_ip AS browser_ip,
  buyer_accepts_marketing AS buyer_accepts_marketing,
  cart_token AS cart_token,
  CAST(checkout_id AS VARCHAR) AS checkout_id,
  confirmed AS confirmed,
  contact_email AS contact_email,
  created_at AS created_at,
  currency AS currency,
  CAST(current_total_price AS DECIMAL(38,9)) AS current_total_price,
  email AS email,
  financial_status AS financial_status,
  gateway AS gateway,
  landing_site AS landing_site,
  name AS name,
  number AS number,
  order_number AS order_number,
  phone AS phone,
  presentment_currency AS presentment_currency,
  processed_at AS processed_at,
  referring_site AS referring_site,
  source_name AS source_name,
  CAST(subtotal_price AS DECIMAL(38,9)) AS subtotal_price,
  tags AS tags,
  taxes_included AS taxes_included,
  test AS test,
  token AS token,
  CAST(total_discounts AS DECIMAL(38,9)) AS total_discounts,
  CAST(total_line_items_price AS DECIMAL(38,9)) AS total_line_items_price,
  CAST(total_price AS DECIMAL(38,9)) AS total_price,
  CAST(total_tax AS DECIMAL(38,9)) AS total_tax,
  total_weight AS total_weight,
  updated_at AS updated_at,
  customer_locale AS customer_locale,
  note AS note,
  closed_at AS closed_at,
  fulfillment_status AS fulfillment_status,
  CAST(location_id AS VARCHAR) AS location_id,
  cancel_reason AS cancel_reason,
  cancelled_at AS cancelled_at,
  CAST(user_id AS VARCHAR) AS user_id,
  COALESCE(CAST(fu.id AS VARCHAR), 'N/A') AS fulfillments_id, fu.created_at AS fulfillments_created_at, fu.updated_at AS fulfillments_updated_at, CAST(fu.location_id AS VARCHAR) AS fulfillments_location_id, fu.name AS fulfillments_name, fu.status AS fulfillments_status, fu.tracking_company AS fulfillments_tracking_company, fu.tracking_number AS fulfillments_tracking_number, fu.shipment_status AS fulfillments_shipment_status,
  CAST(fu.order_id AS VARCHAR) AS fulfillments_orders_id,
  rc.testcase AS receipt_testcase, rc."authorization" AS receipt_authorization, rc.gift_cards AS receipt_gift_cards,
  CAST(fl.id AS VARCHAR) AS line_items_id, CAST(fl.variant_id AS VARCHAR) AS line_items_variant_id, fl.sku AS line_items_sku, fl.quantity AS line_items_quantity, CAST(fl.price AS DECIMAL(38,9)) AS line_items_price,
  CAST(COALESCE(rate_value, 1) AS DECIMAL(38,9)) AS exchange_currency_rate,
  COALESCE(rate_from, currency) AS exchange_currency_code,
  _loader_user_id, _loader_batch_runtime, _loader_batch_id,
  TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM rated
