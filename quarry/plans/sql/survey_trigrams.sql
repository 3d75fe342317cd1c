WITH t AS (SELECT answer_id, list_filter(string_split_regex(lower(regexp_replace(coalesce(answer, ''), '[!-/0-9:-@\[-`{-~]', '', 'g')), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: length(t) >= 2) AS tokens FROM survey_answers WHERE answer IS NOT NULL),
p AS (SELECT tokens[i] AS word1, tokens[i + 1] AS word2, tokens[i + 2] AS word3
      FROM (SELECT tokens, unnest(range(1, len(tokens) - 1)) AS i FROM t))
SELECT word1, word2, word3, CAST(count(*) AS BIGINT) AS n FROM p GROUP BY 1, 2, 3
