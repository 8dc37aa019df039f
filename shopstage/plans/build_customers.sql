-- Staged customers: newest version rows with the default address and exchange rate.
WITH src AS (
  SELECT * FROM customer_feed
  WHERE lower(source_table) LIKE '%storefront%customers'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
), newest AS (
  SELECT * FROM src
  QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
), flat AS (
  SELECT n.*, a.da FROM newest n LEFT JOIN LATERAL (SELECT unnest(n.default_address) AS da) a ON TRUE
)
SELECT split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store,
  COALESCE(CAST(id AS VARCHAR), 'n/a') AS customers_id, email, accepts_marketing, created_at,
  updated_at, first_name, last_name, orders_count, state,
  CAST(total_spent AS DECIMAL(38,9)) AS total_spent, verified_email, tax_exempt, tags, currency,
  phone, CAST(da.id AS DECIMAL(38,9)) AS default_address_id,
  CAST(da.customer_id AS DECIMAL(38,9)) AS default_address_customer_id,
  da.first_name AS default_address_first_name, da.last_name AS default_address_last_name,
  da.address1 AS default_address_address1, da.city AS default_address_city,
  da.province AS default_address_province, da.country AS default_address_country,
  da.zip AS default_address_zip, da.phone AS default_address_phone,
  da.country_code AS default_address_country_code,
  da.province_code AS default_address_province_code, da."default" AS default_address_default,
  last_order_id, note,
  CAST(COALESCE(r.value, 1) AS DECIMAL(38,9)) AS exchange_currency_rate,
  COALESCE(r.from_currency_code, currency) AS exchange_currency_code,
  _loader_user_id, _loader_batch_runtime, _loader_batch_id,
  TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
FROM flat f LEFT JOIN exchange_rates r
  ON r.to_currency_code = f.currency AND r.date = CAST(f.updated_at AS DATE)
