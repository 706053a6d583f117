-- uses: usable, fraud_detection_backfill
WITH outcomes AS (
  SELECT unnest([
    {name: 'AMOUNT_LIMIT_EXCEEDED', label: 'AMOUNT > LIMIT'}, {name: 'AMOUNT_ZSCORE_ANOMALY', label: 'AMOUNT SPIKE'},
    {name: 'IMPOSSIBLE_TRAVEL', label: 'LOCATION'}, {name: 'UNUSUAL_LOCATION', label: 'LOCATION'},
    {name: 'HIGH_FREQUENCY_TRANSACTIONS', label: 'HIGH FREQUENCY'}, {name: 'ANY', label: NULL}], recursive := true)
), judged AS (
  SELECT name,
         coalesce(CASE WHEN name = 'ANY' THEN len(raised) > 0 ELSE list_contains(raised, name) END, false)
           AS is_flagged,
         coalesce(CASE WHEN name = 'ANY' THEN is_anomaly ELSE anomaly_type = label END, false) AS is_target
  FROM outcomes
  LEFT JOIN usable ON true
  LEFT JOIN (SELECT tx_id, list(alarm_type) AS raised FROM fraud_detection_backfill GROUP BY tx_id) USING (tx_id)
)
SELECT name AS alarm_type, count(*) FILTER (is_flagged AND is_target) AS true_positives,
       count(*) FILTER (is_flagged AND NOT is_target) AS false_positives,
       count(*) FILTER (is_target AND NOT is_flagged) AS false_negatives,
       true_positives / nullif(count(*) FILTER (is_flagged), 0) AS precision_rate,
       true_positives / nullif(count(*) FILTER (is_target), 0) AS recall_rate
FROM judged
GROUP BY name
