WITH s AS (
  SELECT series_id, ds, y, row_number() OVER w AS pos,
         y - lag(y, 1) OVER w AS d1,
         (y - lag(y, 1) OVER w) - (lag(y, 1) OVER w - lag(y, 2) OVER w) AS d2
  FROM demand_series WINDOW w AS (PARTITION BY series_id ORDER BY ds)
)
SELECT series_id, ds, 1 AS d, d1 AS value FROM s WHERE pos > 1
UNION ALL
SELECT series_id, ds, 2 AS d, d2 AS value FROM s WHERE pos > 2
