-- uses: sent_alarms
SELECT card_id, user_id, count(*) AS alarm_count, sum(at_risk) AS money_at_risk, max(ts) AS last_ts,
       first(coalesce(alarm_type, 'UNKNOWN') ORDER BY ts DESC NULLS LAST, alarm_id DESC) AS last_alarm_type
FROM sent_alarms
LEFT JOIN (SELECT DISTINCT card_id, user_id FROM cards) USING (card_id)
WHERE card_id IS NOT NULL
GROUP BY card_id, user_id
