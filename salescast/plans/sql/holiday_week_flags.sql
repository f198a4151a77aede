WITH h AS (SELECT DISTINCT holiday, ds, lower_window, upper_window FROM holidays),
eff AS (
  SELECT DISTINCT holiday, CAST(ds + CAST(k AS INTEGER) AS DATE) AS day
  FROM h, LATERAL (SELECT unnest(range(lower_window, upper_window + 1)) AS k)
),
wk AS (SELECT holiday, CAST(date_trunc('week', day) AS DATE) + 6 AS week, CAST(count(DISTINCT day) AS INTEGER) AS days FROM eff GROUP BY holiday, week)
SELECT s.series_id, s.ds, wk.holiday, wk.days FROM demand_series s JOIN wk ON wk.week = s.ds
