WITH v AS (
  SELECT 'tv' AS "column", tv AS x FROM ad_spend
  UNION ALL SELECT 'radio', radio FROM ad_spend
  UNION ALL SELECT 'newspaper', newspaper FROM ad_spend
  UNION ALL SELECT 'sales', sales FROM ad_spend
)
SELECT "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v GROUP BY 1
