SELECT card_id,
       CASE WHEN count(tx_id) = 0 THEN 'unused' WHEN count(c.card_id) = 0 THEN 'unregistered' ELSE 'active' END
         AS card_status,
       count(tx_id) AS transaction_count, count(*) FILTER (t.user_id <> c.user_id) AS user_mismatches,
       count(*) FILTER (t.card_limit <> c.card_limit AND isfinite(t.card_limit) AND isfinite(c.card_limit))
         AS limit_mismatches,
       max(ts) AS last_ts
FROM (SELECT * FROM card_transactions WHERE card_id IS NOT NULL) t
FULL JOIN (SELECT DISTINCT card_id, user_id, card_limit FROM cards) c USING (card_id)
GROUP BY ALL
