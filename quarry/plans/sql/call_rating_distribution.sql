WITH calls AS (
  SELECT DISTINCT ON (call_id) * FROM agent_calls
), counts AS (
  SELECT agent, satisfaction_rating AS rating, CAST(count(*) AS BIGINT) AS n
  FROM calls WHERE satisfaction_rating IS NOT NULL GROUP BY 1, 2
)
SELECT agent, rating, n, n / sum(n) OVER (PARTITION BY agent) AS share FROM counts
