WITH s AS (
  SELECT avg(vote_average) AS c, quantile_cont(vote_count, 0.9) AS m FROM films
), q AS (
  SELECT f.film_id, f.title, f.vote_count, f.vote_average,
    (f.vote_count * f.vote_average + s.m * s.c) / (f.vote_count + s.m) AS score
  FROM films f, s WHERE f.vote_count >= s.m
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, film_id) AS INTEGER) AS rank,
  film_id, title, vote_count, vote_average, score
FROM q
