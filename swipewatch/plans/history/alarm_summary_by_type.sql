-- uses: stored_alarms
SELECT alarm_type, count(*) AS alarm_count, count(DISTINCT card_id) AS card_count, min(ts) AS first_ts,
       max(ts) AS last_ts, sum(at_risk) AS money_at_risk, max(abs_z) AS max_abs_z
FROM stored_alarms
GROUP BY alarm_type
