-- Country names for the store and currency codes of the orders feed.
WITH s AS (
  SELECT DISTINCT split_part(source_table, '_', 2) AS store, currency FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
)
SELECT store, currency,
  CASE store WHEN 'Amazon.co.mx' THEN 'Mexico' WHEN 'Amazon.ca' THEN 'Canada' WHEN 'CAD' THEN 'Canada'
    WHEN 'Amazon.co.uk' THEN 'United Kingdom' WHEN 'UK' THEN 'United Kingdom'
    WHEN 'Amazon.com' THEN 'United States' WHEN 'USD' THEN 'United States' WHEN 'US' THEN 'United States'
    WHEN 'INR' THEN 'India' ELSE store END AS store_country,
  CASE currency WHEN 'Amazon.co.mx' THEN 'Mexico' WHEN 'Amazon.ca' THEN 'Canada' WHEN 'CAD' THEN 'Canada'
    WHEN 'Amazon.co.uk' THEN 'United Kingdom' WHEN 'UK' THEN 'United Kingdom'
    WHEN 'Amazon.com' THEN 'United States' WHEN 'USD' THEN 'United States' WHEN 'US' THEN 'United States'
    WHEN 'INR' THEN 'India' ELSE currency END AS currency_country
FROM s
