-- uses: sent_alarms
WITH marked AS (
  SELECT *, ts > lag(ts) OVER (PARTITION BY card_id ORDER BY ts, alarm_id) + INTERVAL 30 MINUTES AS follows_pause
  FROM sent_alarms
  WHERE card_id IS NOT NULL AND received_at <= ts + INTERVAL 24 HOURS
)
SELECT card_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS alarm_count,
       count(DISTINCT coalesce(alarm_type, 'UNKNOWN')) AS type_count, sum(at_risk) AS money_at_risk
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY card_id ORDER BY ts, alarm_id) AS incident
      FROM marked)
GROUP BY card_id, incident
