SELECT *,
       count(amount) OVER earlier AS window_size,
       avg(amount) OVER earlier AS window_mean,
       CASE WHEN min(amount) OVER earlier < max(amount) OVER earlier THEN stddev_samp(amount) OVER earlier
            WHEN window_size > 1 THEN 0 END AS window_std,
       CASE WHEN window_size >= 12 AND window_std > 0 THEN (amount - window_mean) / window_std END AS z
FROM sequenced
WINDOW earlier AS (PARTITION BY memory_key ORDER BY step ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
