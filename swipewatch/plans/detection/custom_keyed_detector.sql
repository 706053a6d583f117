-- uses: usable
SELECT tx_id, 'LIFETIME_ZSCORE' AS alarm_type, card_id, ts, count(*) OVER past AS history_size,
       (amount - avg(amount) OVER past) / nullif(stddev_samp(amount) OVER past, 0) AS z_score
FROM usable
WINDOW past AS (PARTITION BY card_id ORDER BY tx_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY history_size >= 12 AND min(amount) OVER past < max(amount) OVER past AND abs(z_score) > 4
