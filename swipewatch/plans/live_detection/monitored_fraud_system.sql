-- uses: fraud_detection_stream, sent_alarms, sent_transactions
WITH grown AS (
  SELECT alarm_type, ts, false AS in_session FROM alarm_history
  UNION ALL SELECT alarm_type, ts, false FROM sent_alarms
  UNION ALL SELECT alarm_type, ts, true FROM fraud_detection_stream
)
SELECT row_number() OVER (ORDER BY alarm_type NULLS FIRST) AS row_no, alarm_type, count(*) AS history_count,
       count(*) FILTER (in_session) AS session_count,
       (SELECT coalesce(sum(coalesce(attempted_amount, amount)), 0) FROM fraud_detection_stream) AS money_at_risk,
       (SELECT coalesce(max(abs(z_score)), 0) FROM fraud_detection_stream) AS max_abs_z,
       (SELECT count(*) FROM sent_transactions) AS transaction_count,
       (SELECT count(DISTINCT [card_id]) FROM sent_transactions) AS unique_cards,
       (SELECT list_min(max(ts, 200)) FROM grown) AS view_from_ts
FROM grown
GROUP BY alarm_type
