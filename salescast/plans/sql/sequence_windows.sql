WITH s AS (
  SELECT series_id, ds, y, row_number() OVER w AS pos,
         [lag(y, 4) OVER w, lag(y, 3) OVER w, lag(y, 2) OVER w, lag(y, 1) OVER w] AS features
  FROM demand_series WINDOW w AS (PARTITION BY series_id ORDER BY ds)
)
SELECT series_id, ds, features, y AS label FROM s WHERE pos > 4
