-- uses: usable, ingest_transactions
-- Only the messages keep their ids.
SELECT * REPLACE (CASE WHEN is_live THEN tx_id END AS tx_id)
FROM (SELECT *, card_id AS memory_key, row_number() OVER (PARTITION BY card_id ORDER BY is_live, tx_id) AS step
      FROM (SELECT *, false AS is_live FROM usable
            UNION ALL BY NAME
            SELECT *, true AS is_live FROM ingest_transactions))
