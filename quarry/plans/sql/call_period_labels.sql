WITH calls AS (
  SELECT DISTINCT ON (call_id) * FROM agent_calls
), labels AS (
  SELECT 'week' AS kind, strftime(call_date, '%Y') || '-W' || lpad(CAST(week(call_date) AS VARCHAR), 2, '0') AS label FROM calls
  UNION ALL SELECT 'month', strftime(call_date, '%Y-%m') FROM calls
  UNION ALL SELECT 'quarter', strftime(call_date, '%Y') || '-Q' || CAST(quarter(call_date) AS VARCHAR) FROM calls
  UNION ALL SELECT 'year', strftime(call_date, '%Y') FROM calls
)
SELECT kind, label, CAST(count(*) AS BIGINT) AS calls FROM labels GROUP BY 1, 2
