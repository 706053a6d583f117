-- uses: usable
WITH settings AS (
  SELECT *
  FROM unnest([15, 30, 60, 120]::BIGINT[]) AS lengths(window_length),
       unnest([2.5, 3, 4, 5, 6]::DOUBLE[]) AS limits(threshold)
), scored AS (
  SELECT *,
         CASE WHEN count(*) OVER earlier >= 12 AND min(amount) OVER earlier < max(amount) OVER earlier
              THEN abs(amount - avg(amount) OVER earlier) / stddev_samp(amount) OVER earlier ELSE 0 END AS abs_z
  FROM (SELECT *, unnest([15, 30, 60, 120]) AS window_length FROM usable)
  WINDOW earlier AS (PARTITION BY card_id, window_length ORDER BY tx_id
                     ROWS BETWEEN window_length PRECEDING AND 1 PRECEDING)
)
SELECT window_length, threshold,
       count(*) FILTER (is_flagged) AS alarm_count, count(DISTINCT card_id) FILTER (is_flagged) AS card_count,
       count(*) FILTER (is_flagged AND anomaly_type = 'AMOUNT SPIKE') AS hit_count,
       count(*) FILTER (NOT is_flagged AND anomaly_type = 'AMOUNT SPIKE') AS missed_count
FROM (SELECT *, abs_z > threshold AS is_flagged FROM settings LEFT JOIN scored USING (window_length))
GROUP BY ALL
