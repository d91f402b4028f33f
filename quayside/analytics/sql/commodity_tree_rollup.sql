WITH RECURSIVE paths(leaf, heading, parent_id) AS (
    SELECT commodity_id, commodity_id, parent_id FROM commodities c
    WHERE NOT EXISTS (FROM commodities child WHERE child.parent_id = c.commodity_id)
    UNION
    SELECT leaf, c.commodity_id, c.parent_id FROM paths p JOIN commodities c ON c.commodity_id = p.parent_id
)
SELECT heading AS commodity_id, yearnum, count(DISTINCT leaf) AS leaf_count, count(*) AS fact_rows,
       round(sum(foodvalue), 2) AS total_millionusd
FROM silver JOIN paths ON leaf = silver.commodity_id GROUP BY heading, yearnum
