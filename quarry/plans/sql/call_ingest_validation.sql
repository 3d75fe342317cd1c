WITH t AS (
  SELECT call_id, call_date, call_time, satisfaction_rating,
    upper(trim(answered)) AS a, upper(trim(resolved)) AS r,
    regexp_full_match(call_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AS time_ok,
    CASE WHEN regexp_full_match(avg_talk_duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]')
      THEN CAST(split_part(avg_talk_duration, ':', 1) AS BIGINT) * 3600
         + CAST(split_part(avg_talk_duration, ':', 2) AS BIGINT) * 60
         + CAST(split_part(avg_talk_duration, ':', 3) AS BIGINT) END AS talk_s
  FROM agent_calls
)
SELECT call_id,
  CASE WHEN coalesce(time_ok, false) THEN CAST(strftime(call_date, '%Y-%m-%d') || ' ' || call_time AS TIMESTAMP) END AS call_ts,
  a AS answered, talk_s,
  CASE WHEN a IS NULL OR a NOT IN ('Y', 'N') THEN 'answered'
       WHEN r IS NULL OR r NOT IN ('Y', 'N') THEN 'resolved'
       WHEN NOT coalesce(time_ok, false) THEN 'call_time'
       WHEN a = 'Y' AND talk_s IS NULL THEN 'talk_duration'
       WHEN a = 'Y' AND satisfaction_rating IS NOT NULL AND (satisfaction_rating < 1 OR satisfaction_rating > 5) THEN 'rating'
  END AS reason
FROM t
