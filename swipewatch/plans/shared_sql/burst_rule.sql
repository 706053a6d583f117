-- uses: default_settings as settings, burst_steps
SELECT tx_id, 'HIGH_FREQUENCY_TRANSACTIONS' AS alarm_type, card_id, ts, len(times) AS transaction_count,
       10::DOUBLE AS time_window_seconds
FROM burst_steps
WHERE len(times) > 4
