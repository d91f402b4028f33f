WITH cells AS (
    SELECT country, category, CASE WHEN yearnum BETWEEN 2000 AND 2024 THEN 'y' || yearnum ELSE 'other_years' END AS heading,
           round(sum(foodvalue), 2) AS total
    FROM silver GROUP BY ALL
)
SELECT * FROM cells PIVOT (max(total) FOR heading IN (
    'y2000', 'y2001', 'y2002', 'y2003', 'y2004', 'y2005', 'y2006', 'y2007', 'y2008', 'y2009',
    'y2010', 'y2011', 'y2012', 'y2013', 'y2014', 'y2015', 'y2016', 'y2017', 'y2018', 'y2019',
    'y2020', 'y2021', 'y2022', 'y2023', 'y2024', 'other_years'
))
