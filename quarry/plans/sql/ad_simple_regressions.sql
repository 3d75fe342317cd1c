SELECT 'tv' AS predictor, CAST(regr_count(sales, tv) AS BIGINT) AS n, regr_slope(sales, tv) AS slope, regr_intercept(sales, tv) AS intercept, regr_r2(sales, tv) AS r2 FROM ad_spend
UNION ALL SELECT 'radio' AS predictor, CAST(regr_count(sales, radio) AS BIGINT) AS n, regr_slope(sales, radio) AS slope, regr_intercept(sales, radio) AS intercept, regr_r2(sales, radio) AS r2 FROM ad_spend
UNION ALL SELECT 'newspaper' AS predictor, CAST(regr_count(sales, newspaper) AS BIGINT) AS n, regr_slope(sales, newspaper) AS slope, regr_intercept(sales, newspaper) AS intercept, regr_r2(sales, newspaper) AS r2 FROM ad_spend
