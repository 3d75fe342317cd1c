WITH checks AS (
  SELECT 'call_time' AS "column", call_time AS raw_value,
         regexp_full_match(call_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AS ok FROM agent_calls
  UNION ALL SELECT 'avg_talk_duration', avg_talk_duration,
         regexp_full_match(avg_talk_duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') FROM agent_calls
  UNION ALL SELECT 'answered', answered, answered IN ('Y', 'N') FROM agent_calls
  UNION ALL SELECT 'resolved', resolved, resolved IN ('Y', 'N') FROM agent_calls
)
SELECT "column", raw_value, CAST(count(*) AS BIGINT) AS n
FROM checks WHERE raw_value IS NOT NULL AND NOT ok
GROUP BY 1, 2
