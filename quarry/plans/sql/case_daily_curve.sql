WITH events AS (
  SELECT region_res, case_code, 'case' AS kind, min(date_rep_conf) AS day FROM case_reports
  WHERE date_rep_conf BETWEEN DATE '2020-01-01' AND DATE '2022-12-31' GROUP BY ALL
  UNION ALL
  SELECT region_res, case_code, 'recovery', min(date_recover) FROM case_reports
  WHERE date_recover BETWEEN DATE '2020-01-01' AND DATE '2022-12-31' GROUP BY ALL
  UNION ALL
  SELECT region_res, case_code, 'death', min(date_died) FROM case_reports
  WHERE date_died BETWEEN DATE '2020-01-01' AND DATE '2022-12-31' GROUP BY ALL
), days AS (
  SELECT region_res, CAST(unnest(generate_series(DATE '2020-01-01', DATE '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT DISTINCT region_res FROM events)
), daily AS (
  SELECT d.region_res, d.day, count(*) FILTER (WHERE kind = 'case') AS cases,
    count(*) FILTER (WHERE kind = 'recovery') AS recoveries, count(*) FILTER (WHERE kind = 'death') AS deaths
  FROM days d LEFT JOIN events e ON d.region_res = e.region_res AND d.day = e.day
  GROUP BY d.region_res, d.day
)
SELECT region_res, day, cases, recoveries, deaths,
  sum(cases) OVER (PARTITION BY region_res ORDER BY day ROWS 6 PRECEDING) / 7 AS cases_7day,
  CAST(sum(cases) OVER (PARTITION BY region_res ORDER BY day) AS BIGINT) AS total_cases
FROM daily
