WITH days AS (SELECT DISTINCT TRY_CAST(date AS DATE) AS date FROM daily_sales WHERE TRY_CAST(date AS DATE) IS NOT NULL),
w AS (SELECT date, CAST(date_trunc('week', date) AS DATE) + 6 AS week_end FROM days)
SELECT date, week_end, CAST(year(week_end) AS INTEGER) AS year, CAST(month(week_end) AS INTEGER) AS month,
       CASE WHEN month(week_end) IN (12, 1, 2) THEN 'Winter' WHEN month(week_end) IN (3, 4, 5) THEN 'Spring'
            WHEN month(week_end) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
FROM w
