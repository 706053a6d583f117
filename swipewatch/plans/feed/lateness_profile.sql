WITH arrivals AS (
  SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_date, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay,
         max(epoch_us(ts)) OVER (ORDER BY tx_id) - epoch_us(ts) AS behind
  FROM card_transactions
  WHERE ts IS NOT NULL
)
SELECT received_date, count(*) AS transaction_count, count(*) FILTER (behind > 0) AS behind_count,
       count(*) FILTER (behind > 3600000000) AS behind_1h_count,
       list_sort(list(delay))[(count(*) + 1) // 2] AS delay_p50,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS delay_p99, max(delay) AS delay_max
FROM arrivals
GROUP BY received_date
