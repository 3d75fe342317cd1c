WITH rows AS (
  SELECT DISTINCT * FROM monthly_calls
), typed AS (
  SELECT *, CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'sept' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END AS month_no,
    doctor_consultancy + health_information + ambulance_information + complaints + service_information AS parts
  FROM rows
)
SELECT helpline_id, year, month_no AS month, CAST(total_calls - parts AS BIGINT) AS difference
FROM typed
WHERE month_no IS NOT NULL AND parts IS NOT NULL AND total_calls <> parts
