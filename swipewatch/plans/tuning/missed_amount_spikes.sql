-- uses: archive_by_arrival as sequenced, baselines
SELECT tx_id, card_id, window_size,
       CASE WHEN window_size < 12 THEN 'cold_start'
            WHEN window_std = 0 THEN 'flat_baseline'
            WHEN max(abs(z)) OVER earlier > 4 THEN 'masked'
            ELSE 'below_threshold' END AS reason,
       z AS z_score
FROM baselines
WINDOW earlier AS (PARTITION BY card_id ORDER BY step ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY anomaly_type = 'AMOUNT SPIKE' AND coalesce(abs(z), 0) <= 4
