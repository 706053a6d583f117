-- uses: sent_transactions
SELECT m.message_id,
       CASE WHEN payload IS NULL THEN 'no_payload' ELSE coalesce(s.reason, 'bad_json') END AS reason, payload
FROM transaction_messages m
LEFT JOIN sent_transactions s ON s.message_id = m.message_id
WHERE s.message_id IS NULL OR s.reason IS NOT NULL
