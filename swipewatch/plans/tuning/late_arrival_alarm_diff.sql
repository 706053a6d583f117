-- uses: fraud_detection_backfill as on_arrival, event_time_backfill as in_time
SELECT tx_id, alarm_type, card_id, ts, 'arrival_order' AS raised_in
FROM on_arrival ANTI JOIN in_time USING (tx_id, alarm_type)
UNION ALL
SELECT tx_id, alarm_type, card_id, ts, 'time_order'
FROM in_time ANTI JOIN on_arrival USING (tx_id, alarm_type)
