WITH s AS (
  SELECT series_id, ds, row_number() OVER (PARTITION BY series_id ORDER BY ds DESC) AS back FROM demand_series
),
train AS (SELECT series_id, ds FROM s WHERE back > 50),
last AS (SELECT series_id, max(ds) AS last_ds FROM train GROUP BY series_id)
SELECT series_id, ds, false AS is_future FROM train
UNION ALL
SELECT series_id, CAST(last_ds + CAST(7 * k AS INTEGER) AS DATE) AS ds, true AS is_future
FROM last, range(1, 51) t(k)
