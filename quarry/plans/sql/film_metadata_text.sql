WITH parsed AS (
  SELECT f.film_id,
    coalesce(from_json(f.keywords, '[{"id":"BIGINT","name":"VARCHAR"}]'), []) AS kw,
    coalesce(from_json(f.genres, '[{"id":"BIGINT","name":"VARCHAR"}]'), []) AS gn,
    coalesce(from_json(c."cast", '[{"cast_id":"BIGINT","character":"VARCHAR","name":"VARCHAR","order":"BIGINT"}]'), []) AS cs,
    coalesce(from_json(c.crew, '[{"job":"VARCHAR","name":"VARCHAR"}]'), []) AS cr
  FROM films f LEFT JOIN film_credits c ON f.film_id = c.film_id
), parts AS (
  SELECT film_id,
    list_transform(kw, lambda r: lower(replace(r.name, ' ', ''))) AS k,
    list_transform(cs[1:3], lambda r: lower(replace(r.name, ' ', ''))) AS c,
    lower(replace(list_filter(cr, lambda r: r.job = 'Director')[1].name, ' ', '')) AS director,
    list_transform(gn, lambda r: lower(replace(r.name, ' ', ''))) AS g
  FROM parsed
)
SELECT film_id, director,
  array_to_string(list_concat(k, c, CASE WHEN director IS NULL THEN [] ELSE [director] END, g), ' ') AS metadata
FROM parts
