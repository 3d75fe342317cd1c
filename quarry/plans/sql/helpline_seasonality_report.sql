WITH rows AS (
  SELECT DISTINCT * FROM monthly_calls
), typed AS (
  SELECT *, CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'sept' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END AS month_no FROM rows
)
SELECT month_no AS month,
  CASE month_no WHEN 1 THEN 'January' WHEN 2 THEN 'February' WHEN 3 THEN 'March' WHEN 4 THEN 'April'
    WHEN 5 THEN 'May' WHEN 6 THEN 'June' WHEN 7 THEN 'July' WHEN 8 THEN 'August' WHEN 9 THEN 'September'
    WHEN 10 THEN 'October' WHEN 11 THEN 'November' WHEN 12 THEN 'December' END AS month_name,
  CAST(sum(total_calls) AS BIGINT) AS total_calls,
  CAST(sum(doctor_consultancy) AS BIGINT) AS doctor_consultancy,
  CAST(sum(health_information) AS BIGINT) AS health_information,
  CAST(sum(ambulance_information) AS BIGINT) AS ambulance_information,
  CAST(sum(complaints) AS BIGINT) AS complaints,
  CAST(sum(service_information) AS BIGINT) AS service_information
FROM typed
WHERE month_no IS NOT NULL AND year <> 2020
GROUP BY month_no
