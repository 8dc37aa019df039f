-- Staged order customers: customer and default address of every order version, newest
-- runtime per raw table, order and customer.
WITH src AS (
  SELECT * FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
    AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%storefront%fulfillment_orders'
), flat AS (
  SELECT s.*, cu, da FROM src s
  LEFT JOIN LATERAL (SELECT unnest(s.customer) AS cu) x_cu ON TRUE
  LEFT JOIN LATERAL (SELECT unnest(cu.default_address) AS da) x_da ON TRUE
), newest AS (
  SELECT * FROM flat
  QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id, cu.id)
), rated AS (
  SELECT f.*, r.value AS rate_value, r.from_currency_code AS rate_from
  FROM newest f LEFT JOIN exchange_rates r
    ON r.to_currency_code = f.currency AND r.date = CAST(f.created_at AS DATE)
)
SELECT split_part(source_table, '_', 1) AS brand,
  split_part(source_table, '_', 2) AS store,
  COALESCE(CAST(id AS VARCHAR), 'N/A') AS order_id,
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
  COALESCE(email, 'N/A') AS email,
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
  CAST(cu.id AS VARCHAR) AS customer_id, cu.email AS customer_email, cu.created_at AS customer_created_at, cu.updated_at AS customer_updated_at, cu.first_name AS customer_first_name, cu.last_name AS customer_last_name, cu.orders_count AS customer_orders_count, cu.state AS customer_state, cu.total_spent AS customer_total_spent, cu.tags AS customer_tags,
  da."id" AS default_address_id, da."customer_id" AS default_address_customer_id, da."city" AS default_address_city, da."country" AS default_address_country, da."zip" AS default_address_zip, da."default" AS default_address_default,
  CAST(COALESCE(rate_value, 1) AS DECIMAL(38,9)) AS exchange_currency_rate,
  COALESCE(rate_from, currency) AS exchange_currency_code,
  _loader_user_id, _loader_batch_runtime, _loader_batch_id,
  TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM rated
