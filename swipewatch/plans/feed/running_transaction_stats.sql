SELECT tx_id, count(*) OVER so_far AS transaction_count, count(DISTINCT [card_id]) OVER so_far AS unique_cards,
       sum(CASE WHEN isfinite(amount) THEN amount ELSE 0 END) OVER so_far AS total_amount,
       total_amount / transaction_count AS mean_amount, count(*) FILTER (is_anomaly) OVER so_far AS anomaly_count,
       transaction_count - anomaly_count AS normal_count
FROM card_transactions
WINDOW so_far AS (ORDER BY tx_id)
