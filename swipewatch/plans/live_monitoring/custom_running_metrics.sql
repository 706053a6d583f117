-- uses: stored_alarms
SELECT 'limit_excess' AS metric, coalesce(sum(attempted_amount - available_limit), 0) AS metric_value,
       count(*) AS alarm_count
FROM stored_alarms
WHERE alarm_type = 'AMOUNT_LIMIT_EXCEEDED' AND isfinite(attempted_amount) AND isfinite(available_limit)
UNION ALL
SELECT 'top_speed', greatest(max(speed_kmh), 0), count(*)
FROM stored_alarms
WHERE alarm_type = 'IMPOSSIBLE_TRAVEL' AND isfinite(speed_kmh)
UNION ALL
SELECT 'lowest_z', least(min(z_score), 0), count(*)
FROM stored_alarms
WHERE alarm_type = 'AMOUNT_ZSCORE_ANOMALY' AND isfinite(z_score)
UNION ALL
SELECT 'burst_transactions', coalesce(sum(transaction_count), 0), count(transaction_count)
FROM stored_alarms
WHERE alarm_type = 'HIGH_FREQUENCY_TRANSACTIONS'
