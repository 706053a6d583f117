-- uses: baselines
SELECT tx_id, 'AMOUNT_ZSCORE_ANOMALY' AS alarm_type, card_id, ts,
       floor(100 * amount + 0.500001) / 100 AS amount,
       floor(100 * window_mean + 0.500001) / 100 AS window_mean,
       floor(100 * window_std + 0.500001) / 100 AS window_std,
       floor(100 * z + 0.500001) / 100 AS z_score,
       window_size
FROM baselines
WHERE abs(z) > 4
