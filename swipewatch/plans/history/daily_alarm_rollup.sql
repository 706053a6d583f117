-- uses: stored_alarms
SELECT alarm_date, coalesce(alarm_type, 'UNKNOWN') AS alarm_type, count(*) AS alarm_count,
       count(DISTINCT card_id) AS card_count, sum(at_risk) AS money_at_risk
FROM stored_alarms
WHERE ts IS NOT NULL
GROUP BY ALL
