-- uses: stored_alarms
SELECT user_id, count(DISTINCT c.card_id) AS card_count, count(DISTINCT a.card_id) AS alarmed_cards,
       count(alarm_id) AS alarm_count, coalesce(sum(at_risk), 0) AS money_at_risk, max(ts) AS last_alarm_ts
FROM (SELECT DISTINCT card_id, user_id FROM cards WHERE user_id IS NOT NULL) c
LEFT JOIN stored_alarms a ON a.card_id = c.card_id
GROUP BY user_id
