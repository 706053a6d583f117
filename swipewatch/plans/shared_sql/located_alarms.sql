-- uses: stored_alarms
SELECT card_id, alarm_date, current_lat AS lat, current_lon AS lon
FROM stored_alarms
WHERE alarm_type IN ('IMPOSSIBLE_TRAVEL', 'UNUSUAL_LOCATION') AND card_id IS NOT NULL AND ts IS NOT NULL
  AND isfinite(current_lat + current_lon) AND abs(current_lat) <= 90 AND abs(current_lon) <= 180
