-- uses: sent_transactions
SELECT message_id AS tx_id, card_id, user_id, lat, lon, coalesce(amount, 0) AS amount,
       coalesce(card_limit, 0) AS card_limit, ts, coalesce(is_anomaly, false) AS is_anomaly,
       coalesce(anomaly_type, 'NONE') AS anomaly_type
FROM sent_transactions
WHERE reason IS NULL
