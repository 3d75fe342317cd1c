WITH calls AS (
  SELECT DISTINCT ON (call_id) * FROM agent_calls
), typed AS (
  SELECT topic,
    coalesce(upper(trim(answered)) = 'Y', false) AS a,
    coalesce(upper(trim(resolved)) = 'Y', false) AS r,
    coalesce(speed_of_answer_s, 0) AS speed,
    coalesce(CASE WHEN regexp_full_match(avg_talk_duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]')
      THEN CAST(split_part(avg_talk_duration, ':', 1) AS BIGINT) * 3600
         + CAST(split_part(avg_talk_duration, ':', 2) AS BIGINT) * 60
         + CAST(split_part(avg_talk_duration, ':', 3) AS BIGINT) END, 0) AS talk,
    satisfaction_rating AS rating
  FROM calls
)
SELECT topic,
  CAST(count(*) FILTER (WHERE a) AS BIGINT) AS answered,
  CAST(count(*) FILTER (WHERE NOT a) AS BIGINT) AS not_answered,
  CAST(count(*) FILTER (WHERE r) AS BIGINT) AS resolved,
  CAST(count(*) FILTER (WHERE NOT r) AS BIGINT) AS not_resolved,
  avg(speed) AS avg_speed_of_answer_s,
  avg(talk) AS avg_talk_duration_s,
  avg(rating) AS avg_satisfaction_rating,
  count(*) FILTER (WHERE NOT a) / count(*) AS unanswer_ratio,
  count(*) FILTER (WHERE NOT r) / count(*) AS unresolved_ratio
FROM typed
GROUP BY topic
