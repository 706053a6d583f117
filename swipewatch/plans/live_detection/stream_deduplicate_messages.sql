SELECT message_id, message_key, received_at
FROM transaction_messages
WHERE payload IS NOT NULL
QUALIFY coalesce(
  lag(received_at) OVER (PARTITION BY payload ORDER BY received_at, message_id) < received_at - INTERVAL 1 HOUR, true)
