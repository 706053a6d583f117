-- uses: archive_by_arrival as sequenced, all_rules
SELECT tx_id, alarm_type, card_id, ts FROM all_rules
UNION ALL
SELECT large.tx_id, 'CARD_TESTING', large.card_id, large.ts
FROM sequenced large
JOIN sequenced tiny ON tiny.card_id = large.card_id AND large.step - tiny.step BETWEEN 1 AND 3
WHERE large.amount >= 100 AND tiny.amount > 0 AND tiny.amount < 5
  AND tiny.ts BETWEEN large.ts - INTERVAL 10 MINUTES AND large.ts + INTERVAL 10 MINUTES
GROUP BY ALL
HAVING count(*) = 3
