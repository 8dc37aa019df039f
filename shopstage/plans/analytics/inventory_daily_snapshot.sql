-- End-of-day stock per item and location for every day through 2025-07-02.
WITH lv AS (
  SELECT * FROM inventory_level_feed
  WHERE lower(source_table) LIKE '%storefront%inventory_levels' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
), onhand AS (
  SELECT inventory_item_id, location_id, available, updated_at AS as_of FROM lv
  QUALIFY row_number() OVER (PARTITION BY inventory_item_id, location_id
    ORDER BY updated_at DESC NULLS LAST, _loader_batch_runtime DESC NULLS LAST,
             _loader_batch_id DESC NULLS LAST, available DESC NULLS LAST) = 1
), daily AS (
  SELECT inventory_item_id, location_id, CAST(updated_at AS DATE) AS d, available FROM lv
  WHERE updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY inventory_item_id, location_id, CAST(updated_at AS DATE)
    ORDER BY updated_at DESC NULLS LAST, _loader_batch_runtime DESC NULLS LAST,
             _loader_batch_id DESC NULLS LAST, available DESC NULLS LAST) = 1
), spans AS (
  SELECT *, least(coalesce(lead(d) OVER (PARTITION BY inventory_item_id, location_id ORDER BY d) - 1,
                           DATE '2025-07-02'), DATE '2025-07-02') AS last_d
  FROM daily
)
SELECT inventory_item_id, location_id, CAST(g.day AS DATE) AS snapshot_date, available
FROM spans, LATERAL (SELECT unnest(generate_series(spans.d, spans.last_d, INTERVAL 1 DAY)) AS day) g
WHERE spans.d <= DATE '2025-07-02'
