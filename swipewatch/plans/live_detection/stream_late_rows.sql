-- uses: usable
SELECT tx_id, card_id, ts, max(ts) OVER (PARTITION BY card_id ORDER BY tx_id) AS newest_ts,
       (epoch_us(newest_ts) - epoch_us(ts)) / 1e6 AS behind_seconds
FROM usable
QUALIFY ts < newest_ts
