-- Raw tables per input table: whether the feed job reads them, brand, store and rows.
SELECT 'order_feed' AS feed, source_table, coalesce(lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%' AND lower(source_table) NOT LIKE '%storefront%fulfillment_orders', false) AS selected, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store, count(*) AS raw_rows FROM order_feed GROUP BY source_table
UNION ALL
SELECT 'refund_feed' AS feed, source_table, coalesce(lower(source_table) LIKE '%storefront%refunds' AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%' , false) AS selected, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store, count(*) AS raw_rows FROM refund_feed GROUP BY source_table
UNION ALL
SELECT 'product_feed' AS feed, source_table, coalesce(lower(source_table) LIKE '%storefront%products' AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%' , false) AS selected, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store, count(*) AS raw_rows FROM product_feed GROUP BY source_table
UNION ALL
SELECT 'customer_feed' AS feed, source_table, coalesce(lower(source_table) LIKE '%storefront%customers' AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%' , false) AS selected, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store, count(*) AS raw_rows FROM customer_feed GROUP BY source_table
UNION ALL
SELECT 'transaction_feed' AS feed, source_table, coalesce(lower(source_table) LIKE '%storefront%transactions' AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%' AND lower(source_table) NOT LIKE '%tender%' AND lower(source_table) NOT LIKE '%balance%', false) AS selected, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store, count(*) AS raw_rows FROM transaction_feed GROUP BY source_table
UNION ALL
SELECT 'balance_transaction_feed' AS feed, source_table, coalesce(lower(source_table) LIKE '%storefront%balance_transactions' AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%' , false) AS selected, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store, count(*) AS raw_rows FROM balance_transaction_feed GROUP BY source_table
UNION ALL
SELECT 'dispute_feed' AS feed, source_table, coalesce(lower(source_table) LIKE '%storefront%disputes' AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%' , false) AS selected, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store, count(*) AS raw_rows FROM dispute_feed GROUP BY source_table
UNION ALL
SELECT 'checkout_feed' AS feed, source_table, coalesce(lower(source_table) LIKE '%storefront%abandoned_checkouts' AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%' , false) AS selected, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store, count(*) AS raw_rows FROM checkout_feed GROUP BY source_table
UNION ALL
SELECT 'fulfillment_event_feed' AS feed, source_table, coalesce(lower(source_table) LIKE '%storefront%fulfillment_events' AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%' , false) AS selected, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store, count(*) AS raw_rows FROM fulfillment_event_feed GROUP BY source_table
UNION ALL
SELECT 'inventory_level_feed' AS feed, source_table, coalesce(lower(source_table) LIKE '%storefront%inventory_levels' AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%' , false) AS selected, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store, count(*) AS raw_rows FROM inventory_level_feed GROUP BY source_table
UNION ALL
SELECT 'location_feed' AS feed, source_table, coalesce(lower(source_table) LIKE '%storefront%locations' AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%' , false) AS selected, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store, count(*) AS raw_rows FROM location_feed GROUP BY source_table
