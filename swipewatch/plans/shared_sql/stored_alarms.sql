SELECT alarm_id, alarm_type, card_id, ts, (ts AT TIME ZONE 'UTC')::DATE AS alarm_date,
       details.attempted_amount, details.available_limit, details.amount, details.window_mean, details.window_std,
       details.z_score, details.window_size, details.speed_kmh,
       details.previous_location.lat AS previous_lat, details.previous_location.lon AS previous_lon,
       details.current_location.lat AS current_lat, details.current_location.lon AS current_lon,
       details.frequent_locations, details.note, details.transaction_count, details.time_window_seconds,
       CASE WHEN isfinite(details.attempted_amount) THEN details.attempted_amount
            WHEN isfinite(details.amount) THEN details.amount ELSE 0 END AS at_risk,
       CASE WHEN alarm_type = 'AMOUNT_ZSCORE_ANOMALY' AND isfinite(details.z_score)
            THEN abs(details.z_score) ELSE 0 END AS abs_z
FROM alarm_history
