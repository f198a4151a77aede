WITH h AS (SELECT DISTINCT holiday, ds, lower_window, upper_window FROM holidays),
eff AS (
  SELECT DISTINCT holiday, CAST(k AS INTEGER) AS "offset", CAST(ds + CAST(k AS INTEGER) AS DATE) AS day
  FROM h, LATERAL (SELECT unnest(range(lower_window, upper_window + 1)) AS k)
)
SELECT s.series_id, s.ds, eff.holiday, eff."offset"
FROM demand_series s JOIN eff ON eff.day = s.ds
