-- uses: usable, fraud_detection_backfill
SELECT coalesce(anomaly_type, 'NONE') AS anomaly_type, coalesce(raised, 'NONE') AS alarm_types,
       count(*) AS transaction_count, sum(amount) AS amount_total, coalesce(sum(at_risk), 0) AS money_at_risk
FROM usable
LEFT JOIN (SELECT tx_id, string_agg(alarm_type, ',' ORDER BY alarm_type) AS raised,
                  sum(coalesce(attempted_amount, amount, 0)) AS at_risk
           FROM fraud_detection_backfill
           GROUP BY tx_id) USING (tx_id)
GROUP BY ALL
