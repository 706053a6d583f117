-- uses: fraud_detection_backfill
SELECT (ts AT TIME ZONE 'UTC')::DATE AS alarm_date, alarm_type,
       count(*) FILTER (is_stored AND is_replayed) AS both_count,
       count(*) FILTER (is_replayed IS NULL) AS stored_only, count(*) FILTER (is_stored IS NULL) AS replay_only
FROM (SELECT DISTINCT alarm_type, card_id, ts, true AS is_stored
      FROM alarm_history
      WHERE alarm_type IS NOT NULL AND card_id IS NOT NULL AND ts IS NOT NULL)
FULL JOIN (SELECT DISTINCT alarm_type, card_id, ts, true AS is_replayed FROM fraud_detection_backfill)
  USING (alarm_type, card_id, ts)
GROUP BY ALL
