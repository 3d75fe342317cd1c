WITH t AS (SELECT remark_id, list_filter(string_split_regex(lower(regexp_replace(coalesce(text, ''), '[!-/0-9:-@\[-`{-~]', '', 'g')), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: length(t) >= 2) AS tokens FROM remarks)
SELECT remark_id, array_to_string(tokens, ' ') AS clean_text, CAST(len(tokens) AS INTEGER) AS n_tokens FROM t
