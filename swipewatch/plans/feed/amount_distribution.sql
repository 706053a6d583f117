-- uses: usable
SELECT *, transaction_count / sum(transaction_count) OVER (PARTITION BY anomaly_type) AS label_share
FROM (SELECT coalesce(anomaly_type, 'NONE') AS anomaly_type,
             CASE WHEN card_limit <= 0 THEN -2 WHEN amount < 0 THEN -1
                  ELSE least(floor(amount / card_limit * 10), 20) END::BIGINT AS bucket_no,
             count(*) AS transaction_count, min(amount) AS min_amount, max(amount) AS max_amount,
             avg(amount) AS mean_amount
      FROM usable
      GROUP BY ALL)
