-- uses: parsed_feed, sent_alarms, sent_transactions
SELECT *
FROM (SELECT count(*) AS alarm_count, coalesce(sum(at_risk), 0) AS money_at_risk,
             coalesce(max(abs(z_score)) FILTER (alarm_type = 'AMOUNT_ZSCORE_ANOMALY'), 0) AS max_abs_z
      FROM sent_alarms)
POSITIONAL JOIN
     (SELECT count(*) AS transaction_count, count(DISTINCT [card_id]) AS unique_cards,
             coalesce(sum(amount), 0) AS total_amount, coalesce(total_amount / nullif(count(*), 0), 0) AS mean_amount,
             count(*) FILTER (is_anomaly) AS anomaly_count, count(*) - anomaly_count AS normal_count
      FROM sent_transactions)
POSITIONAL JOIN (SELECT count(*) AS skipped_count FROM parsed_feed WHERE doc IS NULL)
