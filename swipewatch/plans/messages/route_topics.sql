-- uses: parsed_feed
SELECT topic, (received_at AT TIME ZONE 'UTC')::DATE AS received_date, count(*) AS message_count,
       count(*) - count(payload) AS null_count, count(doc) AS routed_count,
       count(payload) - count(doc) AS unreadable_count, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM parsed_feed
GROUP BY ALL
