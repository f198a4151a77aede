WITH d AS (
  SELECT sku, TRY_CAST(date AS DATE) AS day,
         CAST(date_trunc('week', TRY_CAST(date AS DATE)) AS DATE) + 6 AS wk,
         CASE WHEN isnan(units_sold) THEN NULL ELSE units_sold END AS units,
         CASE WHEN isnan(price_unit) THEN NULL ELSE price_unit END AS price,
         promotion_flag, delivery_days, stock_available, delivered_qty,
         brand, segment, category, channel, region, pack_type
  FROM daily_sales
  WHERE date IS NOT NULL AND sku IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
),
base AS (
  SELECT sku, wk,
         avg(units) AS avg_weekly_sales,
         avg(price) AS price_unit,
         CAST(avg(promotion_flag) AS DOUBLE) AS promotion_flag,
         CAST(avg(delivery_days) AS DOUBLE) AS delivery_days,
         CAST(avg(stock_available) AS DOUBLE) AS stock_available,
         CAST(coalesce(sum(delivered_qty), 0) AS BIGINT) AS delivered_qty
  FROM d GROUP BY sku, wk
),
f_brand AS (SELECT sku, wk, brand FROM (SELECT sku, wk, brand, row_number() OVER (PARTITION BY sku, wk ORDER BY day, brand) AS rn FROM d WHERE brand IS NOT NULL) WHERE rn = 1),
f_segment AS (SELECT sku, wk, segment FROM (SELECT sku, wk, segment, row_number() OVER (PARTITION BY sku, wk ORDER BY day, segment) AS rn FROM d WHERE segment IS NOT NULL) WHERE rn = 1),
f_category AS (SELECT sku, wk, category FROM (SELECT sku, wk, category, row_number() OVER (PARTITION BY sku, wk ORDER BY day, category) AS rn FROM d WHERE category IS NOT NULL) WHERE rn = 1),
m_channel AS (SELECT sku, wk, channel FROM (SELECT sku, wk, channel, row_number() OVER (PARTITION BY sku, wk ORDER BY count(*) DESC, channel) AS rn FROM d WHERE channel IS NOT NULL GROUP BY sku, wk, channel) WHERE rn = 1),
m_region AS (SELECT sku, wk, region FROM (SELECT sku, wk, region, row_number() OVER (PARTITION BY sku, wk ORDER BY count(*) DESC, region) AS rn FROM d WHERE region IS NOT NULL GROUP BY sku, wk, region) WHERE rn = 1),
m_pack AS (SELECT sku, wk, pack_type FROM (SELECT sku, wk, pack_type, row_number() OVER (PARTITION BY sku, wk ORDER BY count(*) DESC, pack_type) AS rn FROM d WHERE pack_type IS NOT NULL GROUP BY sku, wk, pack_type) WHERE rn = 1),
rollup AS (
  SELECT b.sku, b.wk AS date, b.avg_weekly_sales, b.price_unit, b.promotion_flag, b.delivery_days,
         b.stock_available, b.delivered_qty, fb.brand, fs.segment, fc.category,
         mc.channel, mr.region, mp.pack_type
  FROM base b
  LEFT JOIN f_brand fb USING (sku, wk)
  LEFT JOIN f_segment fs USING (sku, wk)
  LEFT JOIN f_category fc USING (sku, wk)
  LEFT JOIN m_channel mc USING (sku, wk)
  LEFT JOIN m_region mr USING (sku, wk)
  LEFT JOIN m_pack mp USING (sku, wk)
),
hd AS (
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
),
panel AS (
  SELECT r.sku, r.date,
         coalesce(r.avg_weekly_sales, 0) AS avg_weekly_sales, coalesce(r.price_unit, 0) AS price_unit,
         coalesce(r.promotion_flag, 0) AS promotion_flag, coalesce(r.delivery_days, 0) AS delivery_days,
         coalesce(r.stock_available, 0) AS stock_available, coalesce(r.delivered_qty, 0) AS delivered_qty,
         coalesce(r.brand, '0') AS brand, coalesce(r.segment, '0') AS segment, coalesce(r.category, '0') AS category,
         coalesce(r.channel, '0') AS channel, coalesce(r.region, '0') AS region, coalesce(r.pack_type, '0') AS pack_type,
         coalesce(hc.avg_sales, 0) AS category_avg_sales, coalesce(hs.avg_sales, 0) AS segment_avg_sales,
         coalesce(hb.avg_sales, 0) AS brand_avg_sales
  FROM rollup r
  LEFT JOIN hier hc ON hc.level = 'category' AND hc.member = r.category AND hc.date = r.date
  LEFT JOIN hier hs ON hs.level = 'segment' AND hs.member = r.segment AND hs.date = r.date
  LEFT JOIN hier hb ON hb.level = 'brand' AND hb.member = r.brand AND hb.date = r.date
),
lagged AS (
  SELECT p.*,
         row_number() OVER w AS pos,
         lag(avg_weekly_sales, 1) OVER w AS lag_1,
         lag(avg_weekly_sales, 4) OVER w AS lag_4,
         avg(avg_weekly_sales) OVER (PARTITION BY sku ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_mean_4,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
              WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
  FROM panel p
  WINDOW w AS (PARTITION BY sku ORDER BY date)
),
rows AS (SELECT * FROM lagged WHERE pos > 4),
lv AS (
  SELECT DISTINCT 0 AS ci, 'brand' AS source_col, CAST(brand AS VARCHAR) AS level FROM rows
  UNION ALL
  SELECT DISTINCT 1 AS ci, 'segment' AS source_col, CAST(segment AS VARCHAR) AS level FROM rows
  UNION ALL
  SELECT DISTINCT 2 AS ci, 'category' AS source_col, CAST(category AS VARCHAR) AS level FROM rows
  UNION ALL
  SELECT DISTINCT 3 AS ci, 'channel' AS source_col, CAST(channel AS VARCHAR) AS level FROM rows
  UNION ALL
  SELECT DISTINCT 4 AS ci, 'region' AS source_col, CAST(region AS VARCHAR) AS level FROM rows
  UNION ALL
  SELECT DISTINCT 5 AS ci, 'pack_type' AS source_col, CAST(pack_type AS VARCHAR) AS level FROM rows
  UNION ALL
  SELECT DISTINCT 6 AS ci, 'season' AS source_col, CAST(season AS VARCHAR) AS level FROM rows
),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY ci, level) AS INTEGER) AS position, source_col, level,
         source_col || '_' || level AS feature
  FROM lv WHERE level IS NOT NULL
)
SELECT position, source_col, level, feature FROM vocab
