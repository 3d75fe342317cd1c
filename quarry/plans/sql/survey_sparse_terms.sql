WITH t AS (SELECT answer_id, list_filter(string_split_regex(lower(regexp_replace(coalesce(answer, ''), '[!-/0-9:-@\[-`{-~]', '', 'g')), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: length(t) >= 2) AS tokens FROM survey_answers WHERE answer IS NOT NULL AND answer <> ''),
docs AS (SELECT count(*) AS n FROM t WHERE len(tokens) > 0),
tf AS (SELECT answer_id, term, CAST(count(*) AS BIGINT) AS n FROM (SELECT answer_id, unnest(tokens) AS term FROM t) GROUP BY 1, 2),
df AS (SELECT term, count(*) AS d FROM tf GROUP BY 1)
SELECT tf.answer_id, tf.term, tf.n FROM tf JOIN df USING (term), docs WHERE df.d > 0.01 * docs.n
