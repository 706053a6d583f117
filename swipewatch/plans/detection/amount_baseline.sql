-- uses: archive_by_arrival as sequenced, baselines
SELECT tx_id, card_id, amount, window_size, window_mean, window_std FROM baselines
