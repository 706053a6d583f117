-- uses: sent_alarms
SELECT to_timestamp((floor(epoch_us(ts) / 9e8) - age) * 900) AS window_start,
       coalesce(alarm_type, 'UNKNOWN') AS alarm_type, count(*) AS alarm_count, sum(at_risk) AS money_at_risk
FROM (SELECT *, unnest([0, 1, 2, 3]) AS age FROM sent_alarms WHERE received_at <= ts + INTERVAL 1 HOUR)
GROUP BY ALL
