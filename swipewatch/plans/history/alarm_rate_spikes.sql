WITH hours AS (
  SELECT coalesce(alarm_type, 'UNKNOWN') AS alarm_type, to_timestamp(floor(epoch_us(ts) / 3.6e9) * 3600) AS hour_start,
         count(*) AS alarm_count, count(DISTINCT card_id) AS card_count
  FROM alarm_history
  WHERE ts IS NOT NULL
  GROUP BY ALL
)
SELECT h.alarm_type, h.hour_start, h.alarm_count, coalesce(sum(p.alarm_count), 0)::BIGINT AS previous_count,
       h.card_count
FROM hours h
LEFT JOIN hours p ON p.alarm_type = h.alarm_type AND epoch(h.hour_start) - epoch(p.hour_start) BETWEEN 1 AND 86400
GROUP BY ALL
HAVING h.alarm_count >= 5 AND 6 * h.alarm_count > previous_count
