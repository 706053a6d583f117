-- uses: sent_transactions
SELECT card_id, count(*) AS message_count, count(*) FILTER (message_key IS NULL) AS unkeyed_count,
       count(*) FILTER (message_key <> card_id) AS miskeyed_count, count(DISTINCT topic_partition) AS partition_count
FROM sent_transactions
WHERE card_id IS NOT NULL
GROUP BY card_id
HAVING unkeyed_count > 0 OR miskeyed_count > 0 OR partition_count > 1
