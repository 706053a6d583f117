SELECT count(*) AS transaction_count, count(DISTINCT [card_id]) AS unique_cards,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
       coalesce(total_amount / nullif(count(*), 0), 0) AS mean_amount,
       count(*) FILTER (is_anomaly) AS anomaly_count, count(*) - anomaly_count AS normal_count
FROM card_transactions
