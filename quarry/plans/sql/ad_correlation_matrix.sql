WITH pairs AS (
  SELECT 'tv' AS col1, 'tv' AS col2, 1.0 AS correlation
  UNION ALL SELECT 'tv', 'radio', corr(tv, radio) FROM ad_spend
  UNION ALL SELECT 'tv', 'newspaper', corr(tv, newspaper) FROM ad_spend
  UNION ALL SELECT 'tv', 'sales', corr(tv, sales) FROM ad_spend
  UNION ALL SELECT 'radio', 'tv', corr(radio, tv) FROM ad_spend
  UNION ALL SELECT 'radio' AS col1, 'radio' AS col2, 1.0 AS correlation
  UNION ALL SELECT 'radio', 'newspaper', corr(radio, newspaper) FROM ad_spend
  UNION ALL SELECT 'radio', 'sales', corr(radio, sales) FROM ad_spend
  UNION ALL SELECT 'newspaper', 'tv', corr(newspaper, tv) FROM ad_spend
  UNION ALL SELECT 'newspaper', 'radio', corr(newspaper, radio) FROM ad_spend
  UNION ALL SELECT 'newspaper' AS col1, 'newspaper' AS col2, 1.0 AS correlation
  UNION ALL SELECT 'newspaper', 'sales', corr(newspaper, sales) FROM ad_spend
  UNION ALL SELECT 'sales', 'tv', corr(sales, tv) FROM ad_spend
  UNION ALL SELECT 'sales', 'radio', corr(sales, radio) FROM ad_spend
  UNION ALL SELECT 'sales', 'newspaper', corr(sales, newspaper) FROM ad_spend
  UNION ALL SELECT 'sales' AS col1, 'sales' AS col2, 1.0 AS correlation
)
SELECT col1, col2, CAST(correlation AS DOUBLE) AS correlation FROM pairs
