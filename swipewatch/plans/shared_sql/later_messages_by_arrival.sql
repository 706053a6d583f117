-- uses: ingest_transactions
SELECT *, card_id AS memory_key, row_number() OVER (PARTITION BY card_id ORDER BY tx_id) AS step
FROM ingest_transactions
WHERE tx_id IN (SELECT message_id FROM transaction_messages WHERE received_at >= TIMESTAMPTZ '2025-03-30 00:00:00Z')
