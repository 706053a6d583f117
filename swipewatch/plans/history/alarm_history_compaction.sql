-- uses: stored_alarms
SELECT first_id AS alarm_id, alarm_type, card_id, ts, alarm_date, copies
FROM (SELECT * EXCLUDE (alarm_id), min(alarm_id) AS first_id, count(*) AS copies FROM stored_alarms GROUP BY ALL)
