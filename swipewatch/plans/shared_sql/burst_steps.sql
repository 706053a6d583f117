-- The times that count at each step, for every row of `settings`.
WITH RECURSIVE steps AS (
  SELECT window_seconds, max_transactions, memory_key, 0::BIGINT AS step, []::BIGINT[] AS times
  FROM (SELECT DISTINCT window_seconds, max_transactions FROM settings), (SELECT DISTINCT memory_key FROM sequenced)
  UNION ALL
  SELECT window_seconds, max_transactions, t.memory_key, t.step,
         list_append(
           list_filter(times, lambda kept: len(times) <= max_transactions
                                           AND epoch_us(t.ts) - kept <= window_seconds * 1000000),
           epoch_us(t.ts))
  FROM steps s
  JOIN sequenced t ON t.memory_key = s.memory_key AND t.step = s.step + 1
)
SELECT * FROM steps JOIN sequenced USING (memory_key, step)
