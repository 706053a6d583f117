-- uses: sent_alarms
SELECT alarm_id AS message_id, alarm_type, row_number() OVER (PARTITION BY alarm_type ORDER BY alarm_id DESC) AS row_no,
       card_id, ts, payload
FROM (SELECT * REPLACE (coalesce(alarm_type, 'UNKNOWN') AS alarm_type) FROM sent_alarms)
QUALIFY row_no <= 20
