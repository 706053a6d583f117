-- uses: usable
SELECT *, card_id AS memory_key, row_number() OVER (PARTITION BY card_id ORDER BY ts, tx_id) AS step
FROM usable
WHERE received_at <= ts + INTERVAL 1 HOUR
