WITH rows AS (
  SELECT DISTINCT * FROM monthly_calls
), typed AS (
  SELECT year, total_calls, CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'sept' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END AS month_no FROM rows
)
SELECT month_no AS month,
  CAST(coalesce(sum(total_calls) FILTER (WHERE year = 2015), 0) AS BIGINT) AS y2015,
  CAST(coalesce(sum(total_calls) FILTER (WHERE year = 2016), 0) AS BIGINT) AS y2016,
  CAST(coalesce(sum(total_calls) FILTER (WHERE year = 2017), 0) AS BIGINT) AS y2017,
  CAST(coalesce(sum(total_calls) FILTER (WHERE year = 2018), 0) AS BIGINT) AS y2018,
  CAST(coalesce(sum(total_calls) FILTER (WHERE year = 2019), 0) AS BIGINT) AS y2019,
  CAST(coalesce(sum(total_calls) FILTER (WHERE year = 2020), 0) AS BIGINT) AS y2020,
  CAST(coalesce(sum(total_calls) FILTER (WHERE year = 2021), 0) AS BIGINT) AS y2021,
  CAST(coalesce(sum(total_calls) FILTER (WHERE year = 2022), 0) AS BIGINT) AS y2022,
  CAST(coalesce(sum(total_calls) FILTER (WHERE year = 2023), 0) AS BIGINT) AS y2023,
  CAST(coalesce(sum(total_calls) FILTER (WHERE year = 2024), 0) AS BIGINT) AS y2024
FROM typed WHERE month_no IS NOT NULL
GROUP BY month_no
