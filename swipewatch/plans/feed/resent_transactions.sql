-- uses: usable
SELECT tx_id, first(tx_id) OVER copies AS original_tx_id, card_id, row_number() OVER copies AS copy_no,
       (epoch_us(received_at) - epoch_us(first(received_at) OVER copies)) / 1e6 AS resend_seconds
FROM usable
WINDOW copies AS (PARTITION BY card_id, user_id, lat, lon, amount, card_limit, ts, is_anomaly, anomaly_type
                  ORDER BY tx_id)
QUALIFY copy_no > 1
