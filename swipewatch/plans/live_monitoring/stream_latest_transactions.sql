-- uses: sent_transactions
SELECT message_id, row_number() OVER (ORDER BY message_id DESC) AS row_no, card_id, user_id, lat, lon, amount,
       card_limit, timestamp_text, is_anomaly, anomaly_type
FROM sent_transactions
QUALIFY row_no <= 100
