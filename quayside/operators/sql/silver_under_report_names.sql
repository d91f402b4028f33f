SELECT country AS pais_origen, foodvalue AS millones_usd FROM silver
