SELECT record_id, foodvalue, round(foodvalue) + 0 AS whole_millions FROM silver
