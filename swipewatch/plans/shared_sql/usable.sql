SELECT tx_id, card_id, user_id, location.lat AS lat, location.lon AS lon, amount, card_limit, ts, is_anomaly,
       anomaly_type, received_at
FROM card_transactions
WHERE card_id IS NOT NULL AND ts IS NOT NULL AND isfinite(amount) AND isfinite(card_limit)
  AND isfinite(location.lat) AND isfinite(location.lon)
