SELECT * FROM daily_sales
WHERE date IS NULL OR NOT (date >= '2025-01-01' AND date < '2026-01-01')
