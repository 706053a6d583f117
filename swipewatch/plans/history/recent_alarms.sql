-- uses: stored_alarms
SELECT * EXCLUDE (alarm_date, at_risk, abs_z), row_number() OVER (ORDER BY ts DESC NULLS LAST, alarm_id DESC) AS row_no
FROM stored_alarms
QUALIFY row_no <= 200
