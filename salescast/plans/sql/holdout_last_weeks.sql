SELECT series_id, ds, y,
       CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY ds DESC) <= 50 THEN 'test' ELSE 'train' END AS split
FROM demand_series
