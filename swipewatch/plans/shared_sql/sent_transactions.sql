-- uses: json_values
SELECT message_id, topic_partition, message_key, received_at,
       max(text) FILTER (path = '$.card_id') AS card_id,
       max(text) FILTER (path = '$.user_id') AS user_id,
       max(number) FILTER (path = '$.location.lat') AS lat,
       max(number) FILTER (path = '$.location.lon') AS lon,
       max(number) FILTER (path = '$.amount') AS amount,
       max(number) FILTER (path = '$.limit') AS card_limit,
       max(text) FILTER (path = '$.timestamp') AS timestamp_text,
       max(instant) FILTER (path = '$.timestamp') AS ts,
       max(truth) FILTER (path = '$.is_anomaly') AS is_anomaly,
       max(text) FILTER (path = '$.anomaly_type') AS anomaly_type,
       CASE WHEN card_id IS NULL THEN 'bad_card'
            WHEN lat IS NULL OR lon IS NULL THEN 'bad_location'
            WHEN amount IS NULL AND bool_or(path = '$.amount') THEN 'bad_amount'
            WHEN card_limit IS NULL AND bool_or(path = '$.limit') THEN 'bad_limit'
            WHEN ts IS NULL THEN 'bad_timestamp' END AS reason
FROM json_values
WHERE topic = 'raw_transactions'
GROUP BY message_id, topic_partition, message_key, received_at
