-- Staged order addresses: newest order versions with billing and shipping address columns.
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
  SELECT n.*, ba, sa FROM newest n
  LEFT JOIN LATERAL (SELECT unnest(n.billing_address) AS ba) x_ba ON TRUE
  LEFT JOIN LATERAL (SELECT unnest(n.shipping_address) AS sa) x_sa ON TRUE
), rated AS (
  SELECT f.*, r.value AS rate_value, r.from_currency_code AS rate_from
  FROM flat f LEFT JOIN exchange_rates r
    ON r.to_currency_code = f.currency AND r.date = CAST(f.created_at AS DATE)
)
SELECT split_part(source_table, '_', 1) AS brand,
  split_part(source_table, '_', 2) AS store,
  COALESCE(CAST(id AS VARCHAR), '') AS order_id,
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
  CAST(total_line_items_price AS DECIMAL(38,9)) AS total_line_items,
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
  ba.first_name AS billing_address_first_name, ba.address1 AS billing_address_address1, ba.phone AS billing_address_phone, ba.city AS billing_address_city, ba.zip AS billing_address_zip, ba.province AS billing_address_province, ba.country AS billing_address_country, ba.last_name AS billing_address_last_name, ba.address2 AS billing_address_address2, ba.latitude AS billing_address_latitude, ba.longitude AS billing_address_longitude, ba.name AS billing_address_name, ba.country_code AS billing_address_country_code, ba.province_code AS billing_address_province_code, ba.company AS billing_address_company,
  sa.first_name AS shipping_address_first_name, sa.address1 AS shipping_address_address1, sa.phone AS shipping_address_phone, sa.city AS shipping_address_city, sa.zip AS shipping_address_zip, sa.province AS shipping_address_province, sa.country AS shipping_address_country, sa.last_name AS shipping_address_last_name, sa.address2 AS shipping_address_address2, sa.latitude AS shipping_address_latitude, sa.longitude AS shipping_address_longitude, sa.name AS shipping_address_name, sa.country_code AS shipping_address_country_code, sa.province_code AS shipping_address_province_code, sa.company AS shipping_address_company,
  CAST(COALESCE(rate_value, 1) AS DECIMAL(38,9)) AS exchange_currency_rate,
  COALESCE(rate_from, currency) AS exchange_currency_code,
  _loader_user_id, _loader_batch_runtime, _loader_batch_id,
  TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM rated
