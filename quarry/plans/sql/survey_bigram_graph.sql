WITH t AS (SELECT answer_id, list_filter(string_split_regex(lower(regexp_replace(coalesce(answer, ''), '[!-/0-9:-@\[-`{-~]', '', 'g')), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: length(t) >= 2) AS tokens FROM survey_answers WHERE answer IS NOT NULL),
p AS (SELECT tokens[i] AS src, tokens[i + 1] AS dst FROM (SELECT tokens, unnest(range(1, len(tokens))) AS i FROM t)),
e AS (SELECT src, dst, CAST(count(*) AS BIGINT) AS n FROM p GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT src, dst, n,
  CAST(count(*) OVER (PARTITION BY src) AS BIGINT) AS src_out_degree,
  CAST(count(*) OVER (PARTITION BY dst) AS BIGINT) AS dst_in_degree
FROM e
