-- uses: archive_by_arrival as sequenced, burst_settings as settings, burst_steps
SELECT window_seconds, max_transactions,
       count(*) FILTER (is_flagged) AS alarm_count, count(DISTINCT card_id) FILTER (is_flagged) AS card_count,
       count(*) FILTER (is_flagged AND anomaly_type = 'HIGH FREQUENCY') AS hit_count,
       count(*) FILTER (NOT is_flagged AND anomaly_type = 'HIGH FREQUENCY') AS missed_count
FROM (SELECT *, len(times) > max_transactions AS is_flagged
      FROM settings LEFT JOIN burst_steps USING (window_seconds, max_transactions))
GROUP BY ALL
