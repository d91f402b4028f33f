WITH RECURSIVE links(a, b) AS (
    SELECT old_commodity_id, new_commodity_id FROM commodity_recodes
    UNION
    SELECT new_commodity_id, old_commodity_id FROM commodity_recodes
),
relatives(commodity_id, other_id) AS (
    SELECT id, id FROM (SELECT commodity_id AS id FROM commodities UNION SELECT a FROM links WHERE a IS NOT NULL)
    UNION
    SELECT commodity_id, b FROM relatives JOIN links ON a = other_id AND b IS NOT NULL
)
SELECT commodity_id, min(other_id) AS family_id, count(*) AS family_size FROM relatives GROUP BY commodity_id
