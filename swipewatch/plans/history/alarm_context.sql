-- uses: usable
SELECT alarm_id, arg_max(tx_id, (t.ts, tx_id)) AS last_tx_id, arg_max(amount, (t.ts, tx_id)) AS last_amount,
       count(*) FILTER (epoch_us(a.ts) - epoch_us(t.ts) < 86400000000) AS tx_count_24h,
       coalesce(sum(amount) FILTER (epoch_us(a.ts) - epoch_us(t.ts) < 86400000000), 0) AS amount_24h
FROM alarm_history a
LEFT JOIN usable t ON t.card_id = a.card_id AND t.ts <= a.ts
GROUP BY alarm_id
