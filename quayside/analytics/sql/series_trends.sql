SELECT commodity, country, count(*) AS year_count, regr_slope(total, yearnum) AS slope,
       regr_intercept(total, yearnum) + slope * (max(yearnum)::DOUBLE + 1) AS next_value,
       CASE WHEN min(total) < max(total) THEN regr_r2(total, yearnum) END AS r_squared
FROM series_totals GROUP BY commodity, country HAVING count(*) >= 3
