WITH t AS (SELECT remark_id, list_filter(string_split_regex(lower(regexp_replace(coalesce(text, ''), '[!-/0-9:-@\[-`{-~]', '', 'g')), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: length(t) >= 2) AS tokens FROM remarks),
n AS (SELECT count(*) AS n FROM remarks),
tf AS (SELECT remark_id, term, count(*) AS c FROM (SELECT remark_id, unnest(tokens) AS term FROM t) GROUP BY 1, 2),
df AS (SELECT term, count(*) AS d FROM tf GROUP BY 1),
w AS (SELECT tf.remark_id, tf.term, tf.c * (ln((1 + n.n) / (1 + df.d)) + 1) AS w FROM tf JOIN df USING (term), n)
SELECT remark_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY remark_id)) AS weight FROM w
