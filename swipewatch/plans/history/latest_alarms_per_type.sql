-- uses: stored_alarms
SELECT *, row_number() OVER (PARTITION BY alarm_type ORDER BY alarm_id DESC) AS row_no
FROM (SELECT * EXCLUDE (alarm_date, at_risk, abs_z) REPLACE (coalesce(alarm_type, 'UNKNOWN') AS alarm_type)
      FROM stored_alarms)
QUALIFY row_no <= 20
