-- uses: sent_alarms, sent_transactions
SELECT alarm_id, alarm_type, a.card_id, count(t.message_id) AS match_count, min(t.message_id) AS tx_id,
       first(t.user_id ORDER BY t.message_id) AS user_id, first(t.amount ORDER BY t.message_id) AS amount
FROM sent_alarms a
LEFT JOIN (SELECT * REPLACE (coalesce(amount, 0) AS amount) FROM sent_transactions WHERE reason IS NULL) t
  ON t.card_id = a.card_id AND t.ts = a.ts AND abs(epoch_us(t.received_at) - epoch_us(a.received_at)) <= 3600000000
GROUP BY alarm_id, alarm_type, a.card_id
