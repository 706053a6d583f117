-- uses: fraud_detection_stream
SELECT alarm_type, count(*) AS alarm_count, count(DISTINCT card_id) AS card_count, min(ts) AS first_ts,
       max(ts) AS last_ts, sum(coalesce(attempted_amount, amount, 0)) AS money_at_risk,
       coalesce(max(abs(z_score)), 0) AS max_abs_z
FROM fraud_detection_stream
GROUP BY alarm_type
