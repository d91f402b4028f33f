SELECT file_id, commodity, country, uom, category,
       try_cast(trunc(try_cast(yearnum AS DOUBLE)) AS INTEGER) AS yearnum,
       try_cast(foodvalue AS DOUBLE) AS foodvalue, tariffcode
FROM delivered
