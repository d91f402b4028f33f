SELECT 'imports' AS table_name, count(*) AS row_count FROM silver
UNION ALL
SELECT 'category_averages', count(*) FROM (SELECT DISTINCT category FROM silver)
