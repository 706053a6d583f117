-- uses: json_values
SELECT message_id AS alarm_id, received_at, payload,
       max(text) FILTER (path = '$.alarm_type') AS alarm_type,
       max(text) FILTER (path = '$.card_id') AS card_id,
       max(instant) FILTER (path = '$.timestamp') AS ts,
       max(number) FILTER (path = '$.details.attempted_amount') AS attempted_amount,
       max(number) FILTER (path = '$.details.available_limit') AS available_limit,
       max(number) FILTER (path = '$.details.amount') AS amount,
       max(number) FILTER (path = '$.details.window_mean') AS window_mean,
       max(number) FILTER (path = '$.details.window_std') AS window_std,
       max(number) FILTER (path = '$.details.z_score') AS z_score,
       max(whole) FILTER (path = '$.details.window_size') AS window_size,
       max(number) FILTER (path = '$.details.speed_kmh') AS speed_kmh,
       max(number) FILTER (path = '$.details.previous_location.lat') AS previous_lat,
       max(number) FILTER (path = '$.details.previous_location.lon') AS previous_lon,
       max(number) FILTER (path = '$.details.current_location.lat') AS current_lat,
       max(number) FILTER (path = '$.details.current_location.lon') AS current_lon,
       max(whole) FILTER (path = '$.details.frequent_locations') AS frequent_locations,
       max(text) FILTER (path = '$.details.note') AS note,
       max(whole) FILTER (path = '$.details.transaction_count') AS transaction_count,
       max(number) FILTER (path = '$.details.time_window_seconds') AS time_window_seconds,
       coalesce(attempted_amount, amount, 0) AS at_risk
FROM json_values
WHERE topic = 'alarms'
GROUP BY message_id, received_at, payload
