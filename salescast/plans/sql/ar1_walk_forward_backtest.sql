WITH el AS (
  SELECT series_id, ds, y FROM (
    SELECT series_id, ds, y, count(*) OVER (PARTITION BY series_id) AS n, count(y) OVER (PARTITION BY series_id) AS nn FROM demand_series
  ) WHERE n = nn AND n >= 10
),
pos AS (
  SELECT series_id, ds, y, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS position,
         count(*) OVER (PARTITION BY series_id) AS n,
         lag(y) OVER (PARTITION BY series_id ORDER BY ds) AS x
  FROM el
),
fc AS (
  SELECT series_id, ds, y, x, position, n,
         regr_slope(y, x) OVER past AS b,
         regr_intercept(y, x) OVER past AS a,
         avg(CASE WHEN x IS NOT NULL THEN y END) OVER past AS pm,
         avg(y) OVER past AS rm
  FROM pos
  WINDOW past AS (PARTITION BY series_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
pred AS (
  SELECT series_id, ds, CAST(position - (n * 66) // 100 AS INTEGER) AS step, y,
         CASE WHEN b IS NULL OR isnan(b) THEN pm ELSE a + b * x END AS ar1, x AS rw, rm
  FROM fc WHERE position > (n * 66) // 100
)
SELECT series_id, ds, step, y, ar1 AS yhat FROM pred
