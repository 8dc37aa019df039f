-- Staged refund transactions: the newest refund version across all store tables, one
-- row per payment transaction, numbered 1..n per refund.
WITH src AS (
  SELECT * FROM refund_feed
  WHERE lower(source_table) LIKE '%storefront%refunds'
    AND lower(source_table) NOT LIKE '%googleanalytics%' AND lower(source_table) NOT LIKE 'v1%'
  QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY id)
), t AS (
  SELECT s.*, x.tx FROM src s LEFT JOIN LATERAL (SELECT unnest(s.transactions) AS tx) x ON TRUE
), out AS (
  SELECT split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store,
    CAST(id AS VARCHAR) AS refund_id, CAST(order_id AS VARCHAR) AS order_id, created_at, note,
    CAST(user_id AS VARCHAR) AS user_id, processed_at, restock, admin_graphql_api_id,
    COALESCE(CAST(tx.id AS VARCHAR), 'N/A') AS transactions_id,
    CAST(tx.order_id AS VARCHAR) AS transactions_order_id, tx.kind AS transactions_kind,
    tx.gateway AS transactions_gateway, tx.status AS transactions_status,
    tx.created_at AS transactions_created_at, tx.test AS transactions_test,
    tx."authorization" AS transactions_authorization,
    CAST(tx.parent_id AS VARCHAR) AS transactions_parent_id,
    tx.processed_at AS transactions_processed_at,
    CAST(tx.amount AS DECIMAL(38,9)) AS transactions_amount, tx.currency AS transactions_currency,
    tx.message AS transactions_message, tx.error_code AS transactions_error_code,
    CAST(COALESCE(r.value, 1) AS DECIMAL(38,9)) AS exchange_currency_rate,
    COALESCE(r.from_currency_code, tx.currency) AS exchange_currency_code,
    _loader_user_id, _loader_batch_runtime, _loader_batch_id,
    TIMESTAMP '2025-07-03 00:00:00' AS _last_updated, 'manual' AS _run_id
  FROM t LEFT JOIN exchange_rates r
    ON r.to_currency_code = t.tx.currency AND r.date = CAST(t.created_at AS DATE)
)
SELECT *, CAST(row_number() OVER (PARTITION BY refund_id
  ORDER BY transactions_id NULLS FIRST, transactions_created_at NULLS FIRST,
    transactions_amount NULLS FIRST, transactions_kind NULLS FIRST, transactions_status NULLS FIRST,
    exchange_currency_code NULLS FIRST, exchange_currency_rate NULLS FIRST,
    _loader_batch_id NULLS FIRST, brand, store) AS BIGINT) AS _seq_id
FROM out
