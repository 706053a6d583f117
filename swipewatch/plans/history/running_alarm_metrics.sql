-- uses: stored_alarms
SELECT alarm_id, alarm_type, at_risk AS amount_at_risk, count(*) OVER so_far AS alarm_count,
       count(*) OVER (PARTITION BY alarm_type ORDER BY alarm_id) AS type_count,
       sum(at_risk) OVER so_far AS money_at_risk, max(abs_z) OVER so_far AS max_abs_z
FROM (SELECT * REPLACE (coalesce(alarm_type, 'UNKNOWN') AS alarm_type) FROM stored_alarms)
WINDOW so_far AS (ORDER BY alarm_id)
