-- Values outside the declared lists of staged tracking events and balance movements.
WITH ev AS (
  SELECT split_part(source_table, '_', 1) AS brand, status FROM fulfillment_event_feed
  WHERE lower(source_table) LIKE '%storefront%fulfillment_events'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
  QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
), bt_rows AS (
  SELECT * FROM balance_transaction_feed
  WHERE lower(source_table) LIKE '%storefront%balance_transactions'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
  QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY source_table, id)
), bt AS (
  SELECT split_part(b.source_table, '_', 1) AS brand, b.payout_status
  FROM bt_rows b LEFT JOIN exchange_rates r
    ON r.to_currency_code = b.currency AND r.date = CAST(b.processed_at AS DATE)
)
SELECT 'fulfillment_events' AS entity, 'status' AS column_name, status AS value, count(*) AS failing_rows
FROM ev WHERE status IS NOT NULL AND status NOT IN ('status', 'in_transit', 'confirmed',
  'out_for_delivery', 'label_printed', 'delivered', 'label_purchased', 'attempted_delivery', 'failure')
GROUP BY status
UNION ALL
SELECT 'fulfillment_events', 'brand', brand, count(*) FROM ev
WHERE brand IS NOT NULL AND brand NOT IN ('B') GROUP BY brand
UNION ALL
SELECT 'balance_transactions', 'payout_status', payout_status, count(*) FROM bt
WHERE payout_status IS NOT NULL AND payout_status NOT IN ('in_transit', 'pending', 'paid')
GROUP BY payout_status
UNION ALL
SELECT 'balance_transactions', 'brand', brand, count(*) FROM bt
WHERE brand IS NOT NULL AND brand NOT IN ('B') GROUP BY brand
