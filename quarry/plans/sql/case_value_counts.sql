WITH pairs AS (
  SELECT 'sex' AS "column", sex AS value FROM case_reports
  UNION ALL SELECT 'age_group', age_group FROM case_reports
  UNION ALL SELECT 'removal_type', removal_type FROM case_reports
  UNION ALL SELECT 'admitted', admitted FROM case_reports
  UNION ALL SELECT 'health_status', health_status FROM case_reports
  UNION ALL SELECT 'region_res', region_res FROM case_reports
)
SELECT "column", value, CAST(count(*) AS BIGINT) AS n FROM pairs WHERE value IS NOT NULL GROUP BY 1, 2
