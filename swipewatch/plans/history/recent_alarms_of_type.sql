-- uses: stored_alarms
SELECT alarm_id, row_number() OVER (ORDER BY ts DESC NULLS LAST, alarm_id DESC) AS row_no, card_id, ts, speed_kmh,
       previous_lat, previous_lon, current_lat, current_lon
FROM stored_alarms
WHERE alarm_type = 'IMPOSSIBLE_TRAVEL'
QUALIFY row_no <= 200
