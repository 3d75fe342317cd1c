WITH g AS (
  SELECT DISTINCT film_id, vote_count, vote_average,
    unnest(from_json(genres, '[{"id":"BIGINT","name":"VARCHAR"}]')).name AS genre
  FROM films
)
SELECT genre, CAST(count(*) AS BIGINT) AS films, CAST(sum(vote_count) AS BIGINT) AS votes,
  CASE WHEN sum(vote_count) <> 0 THEN sum(vote_count * vote_average) / sum(vote_count) END AS weighted_average
FROM g GROUP BY genre
