WITH rows AS (
  SELECT DISTINCT * FROM monthly_calls
), totals AS (
  SELECT 'doctor_consultancy' AS call_type, CAST(sum(doctor_consultancy) AS BIGINT) AS total FROM rows
  UNION ALL SELECT 'health_information', CAST(sum(health_information) AS BIGINT) FROM rows
  UNION ALL SELECT 'ambulance_information', CAST(sum(ambulance_information) AS BIGINT) FROM rows
  UNION ALL SELECT 'complaints', CAST(sum(complaints) AS BIGINT) FROM rows
  UNION ALL SELECT 'service_information', CAST(sum(service_information) AS BIGINT) FROM rows
)
SELECT call_type, total, total / sum(total) OVER () AS share FROM totals
