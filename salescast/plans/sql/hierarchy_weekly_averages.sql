WITH hd AS (
  SELECT CAST(date_trunc('week', TRY_CAST(date AS DATE)) AS DATE) + 6 AS wk,
         CASE WHEN isnan(units_sold) THEN NULL ELSE units_sold END AS units,
         category, segment, brand
  FROM daily_sales WHERE date IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
),
hier AS (
  SELECT 'category' AS level, category AS member, wk AS date, avg(units) AS avg_sales FROM hd WHERE category IS NOT NULL GROUP BY category, wk
  UNION ALL
  SELECT 'segment', segment, wk, avg(units) FROM hd WHERE segment IS NOT NULL GROUP BY segment, wk
  UNION ALL
  SELECT 'brand', brand, wk, avg(units) FROM hd WHERE brand IS NOT NULL GROUP BY brand, wk
)
SELECT level, member, date, avg_sales FROM hier
