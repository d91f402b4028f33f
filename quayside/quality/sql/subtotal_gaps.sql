WITH RECURSIVE paths(leaf, heading, parent_id) AS (
    SELECT commodity_id, commodity_id, parent_id FROM commodities c
    WHERE NOT EXISTS (FROM commodities child WHERE child.parent_id = c.commodity_id)
    UNION
    SELECT leaf, c.commodity_id, c.parent_id FROM paths p JOIN commodities c ON c.commodity_id = p.parent_id
),
summed AS (
    SELECT heading AS commodity_id, country, yearnum, round(sum(foodvalue), 2) AS total
    FROM silver JOIN paths ON leaf = silver.commodity_id GROUP BY heading, country, yearnum
),
stated AS (
    SELECT commodity_id, country, yearnum, round(sum(foodvalue), 2) AS stated_total
    FROM silver SEMI JOIN commodities USING (commodity_id)
    WHERE commodity_id IN (SELECT parent_id FROM commodities) GROUP BY ALL
)
SELECT commodity_id, country, yearnum, stated_total, coalesce(total, 0) AS lines_total,
       round(stated_total - lines_total, 2) + 0 AS gap
FROM stated LEFT JOIN summed USING (commodity_id, country, yearnum)
