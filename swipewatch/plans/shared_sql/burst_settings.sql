SELECT *
FROM unnest([2, 10, 60, 300]::BIGINT[]) AS spans(window_seconds),
     unnest([2, 4, 8]::BIGINT[]) AS counts(max_transactions)
