-- uses: sent_alarms
SELECT alarm_type, row_number() OVER (ORDER BY alarm_type) AS row_no, count(*) AS alarm_count
FROM (SELECT coalesce(alarm_type, 'UNKNOWN') AS alarm_type FROM sent_alarms)
GROUP BY alarm_type
