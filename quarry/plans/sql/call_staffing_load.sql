WITH calls AS (
  SELECT DISTINCT call_id, call_date + CAST(call_time AS INTERVAL) AS begins,
    call_date + CAST(call_time AS INTERVAL) + to_seconds(CAST(substr(avg_talk_duration, 1, 2) AS BIGINT) * 3600
      + CAST(substr(avg_talk_duration, 4, 2) AS BIGINT) * 60 + CAST(substr(avg_talk_duration, 7, 2) AS BIGINT)) AS ends
  FROM agent_calls
  WHERE upper(trim(answered)) = 'Y' AND regexp_full_match(call_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND regexp_full_match(avg_talk_duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]')
), pieces AS (
  SELECT call_id, slot, greatest(begins, slot) AS begins, least(ends, slot + INTERVAL 1 HOUR) AS ends
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', begins), ends, INTERVAL 1 HOUR)) AS slot FROM calls)
  WHERE slot < ends AND begins < ends
), moments AS (
  SELECT a.slot, a.begins, count(DISTINCT b.call_id) AS running
  FROM pieces a JOIN pieces b ON a.slot = b.slot AND b.begins <= a.begins AND b.ends > a.begins
  GROUP BY a.slot, a.begins
), loads AS (
  SELECT slot, sum(epoch(ends) - epoch(begins)) / 3600 AS mean_load FROM pieces GROUP BY slot
)
SELECT CAST(slot AS DATE) AS day, CAST(hour(slot) AS INTEGER) AS hour, max(running) AS peak, any_value(mean_load) AS mean_load
FROM moments JOIN loads USING (slot)
GROUP BY slot
