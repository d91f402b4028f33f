WITH RECURSIVE links AS (
    SELECT *, dense_rank() OVER (ORDER BY effective_year) AS turn,
           count(*) OVER (PARTITION BY old_commodity_id, effective_year) AS heirs
    FROM (SELECT DISTINCT * FROM commodity_recodes WHERE new_commodity_id IS NOT NULL)
),
last_turn AS (SELECT coalesce(max(turn), 0) FROM links),
amounts(done, commodity_id, country, yearnum, amount) AS (
    SELECT 0, commodity_id, country, yearnum, sum(foodvalue)
    FROM silver WHERE isfinite(foodvalue) GROUP BY commodity_id, country, yearnum
    UNION ALL
    SELECT done + 1, coalesce(new_commodity_id, commodity_id), country, yearnum, sum(amount / coalesce(heirs, 1))
    FROM amounts LEFT JOIN links ON turn = done + 1 AND old_commodity_id = commodity_id AND effective_year > yearnum
    WHERE done < (FROM last_turn) GROUP BY 1, 2, 3, 4
)
SELECT commodity_id, country, yearnum, amount AS restated_value FROM amounts WHERE done = (FROM last_turn)
