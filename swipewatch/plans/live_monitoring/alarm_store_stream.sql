-- uses: sent_alarms
SELECT alarm_id, alarm_type, card_id, ts, (ts AT TIME ZONE 'UTC')::DATE AS alarm_date,
       * EXCLUDE (alarm_id, alarm_type, card_id, ts, received_at, payload, at_risk)
FROM sent_alarms
