-- uses: stored_alarms, alarm_store_stream
WITH both_sides AS (
  SELECT 'history' AS origin, * EXCLUDE (at_risk, abs_z) FROM stored_alarms
  UNION ALL BY NAME
  SELECT 'topic' AS origin, * FROM alarm_store_stream
)
SELECT origin, alarm_id, alarm_type, card_id, ts
FROM both_sides
QUALIFY origin = 'history' OR 1 = row_number() OVER (
  PARTITION BY alarm_type, card_id, ts, attempted_amount, available_limit, amount, window_mean, window_std, z_score,
               window_size, speed_kmh, previous_lat, previous_lon, current_lat, current_lon, frequent_locations, note,
               transaction_count, time_window_seconds
  ORDER BY origin, alarm_id)
