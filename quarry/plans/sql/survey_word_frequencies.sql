WITH t AS (SELECT answer_id, list_filter(string_split_regex(lower(regexp_replace(coalesce(answer, ''), '[!-/0-9:-@\[-`{-~]', '', 'g')), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: length(t) >= 2) AS tokens FROM survey_answers WHERE answer IS NOT NULL AND answer <> ''),
w AS (SELECT unnest(tokens) AS word FROM t),
c AS (SELECT word, CAST(count(*) AS BIGINT) AS n FROM w WHERE length(word) < 20 GROUP BY 1 HAVING count(*) >= 2)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c) WHERE rank <= 100
