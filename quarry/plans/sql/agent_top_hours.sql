WITH calls AS (
  SELECT DISTINCT ON (call_id) * FROM agent_calls
), hours AS (
  SELECT agent, CAST(substr(call_time, 1, 2) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS answered
  FROM calls
  WHERE regexp_full_match(call_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND upper(trim(answered)) = 'Y'
  GROUP BY 1, 2
)
SELECT agent, CAST(rank AS INTEGER) AS rank, hour, answered
FROM (SELECT *, row_number() OVER (PARTITION BY agent ORDER BY answered DESC, hour) AS rank FROM hours)
WHERE rank <= 3
