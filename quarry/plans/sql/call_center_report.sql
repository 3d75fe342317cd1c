WITH calls AS (
  SELECT DISTINCT ON (call_id) * FROM agent_calls
), typed AS (
  SELECT agent, call_date,
    coalesce(upper(trim(answered)) = 'Y', false) AS a,
    coalesce(upper(trim(resolved)) = 'Y', false) AS r,
    coalesce(speed_of_answer_s, 0) AS speed,
    coalesce(CASE WHEN regexp_full_match(avg_talk_duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]')
      THEN CAST(split_part(avg_talk_duration, ':', 1) AS BIGINT) * 3600
         + CAST(split_part(avg_talk_duration, ':', 2) AS BIGINT) * 60
         + CAST(split_part(avg_talk_duration, ':', 3) AS BIGINT) END, 0) AS talk,
    satisfaction_rating AS rating,
    CASE WHEN regexp_full_match(call_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN CAST(substr(call_time, 1, 2) AS INTEGER) END AS hour
  FROM calls
), expanded AS (
  SELECT 'overall' AS grain, CAST(NULL AS VARCHAR) AS period, * FROM typed
  UNION ALL SELECT 'month', strftime(call_date, '%b'), * FROM typed
  UNION ALL SELECT 'week', CAST(CAST(strftime(call_date, '%U') AS INTEGER) + 1 AS VARCHAR), * FROM typed
  UNION ALL SELECT 'weekday', strftime(call_date, '%a'), * FROM typed
  UNION ALL SELECT 'hour', CAST(hour AS VARCHAR), * FROM typed WHERE hour IS NOT NULL
)
SELECT grain, agent, period,
  CAST(count(*) FILTER (WHERE a) AS BIGINT) AS answered,
  CAST(count(*) FILTER (WHERE NOT a) AS BIGINT) AS not_answered,
  CAST(count(*) FILTER (WHERE r) AS BIGINT) AS resolved,
  CAST(count(*) FILTER (WHERE NOT r) AS BIGINT) AS not_resolved,
  avg(speed) AS avg_speed_of_answer_s,
  avg(talk) AS avg_talk_duration_s,
  avg(rating) AS avg_satisfaction_rating
FROM expanded
GROUP BY grain, agent, period
