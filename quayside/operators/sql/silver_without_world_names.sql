SELECT * FROM silver WHERE NOT contains(country, 'WORLD')
