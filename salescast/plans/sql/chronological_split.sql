WITH s AS (
  SELECT series_id, ds, y, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS position,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM demand_series
)
SELECT series_id, ds, y, CAST(position AS INTEGER) AS position,
       CASE WHEN position <= (n * 66) // 100 THEN 'train' ELSE 'test' END AS split
FROM s
