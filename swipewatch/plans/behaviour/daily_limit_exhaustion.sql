-- uses: usable
WITH payments AS (
  SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS spend_date, floor(100 * amount + 0.500001) AS cents FROM usable
), running AS (
  SELECT *, sum(cents) OVER (PARTITION BY card_id, spend_date ORDER BY ts, tx_id) AS spent,
         spent > floor(100 * card_limit + 0.500001) AS is_over
  FROM payments
)
SELECT card_id, spend_date, first(tx_id ORDER BY ts, tx_id) FILTER (is_over) AS crossing_tx_id,
       first(spent ORDER BY ts, tx_id) FILTER (is_over) / 100 AS spent_at_crossing, sum(cents) / 100 AS day_total,
       count(*) AS transaction_count
FROM running
GROUP BY card_id, spend_date
HAVING bool_or(is_over)
