WITH el AS (
  SELECT series_id, ds, y FROM (
    SELECT series_id, ds, y, count(*) OVER (PARTITION BY series_id) AS n, count(y) OVER (PARTITION BY series_id) AS nn FROM demand_series
  ) WHERE n = nn AND n >= 10
),
pos AS (
  SELECT series_id, ds, y, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS position,
         (count(*) OVER (PARTITION BY series_id) * 66) // 100 AS n_train,
         lag(y) OVER (PARTITION BY series_id ORDER BY ds) AS x
  FROM el
),
fit AS (
  SELECT series_id, max(n_train) AS n_train, regr_slope(y, x) AS b, regr_intercept(y, x) AS a,
         avg(CASE WHEN x IS NOT NULL THEN y END) AS pm, arg_max(y, position) AS last_y
  FROM pos WHERE position <= n_train GROUP BY series_id
)
SELECT series_id, CAST(n_train AS INTEGER) AS n_train,
       CASE WHEN b IS NULL OR isnan(b) THEN pm ELSE a END AS intercept, CASE WHEN b IS NULL OR isnan(b) THEN 0.0 ELSE b END AS slope, last_y
FROM fit
