-- uses: archive_by_arrival as sequenced, legs
SELECT tx_id, card_id, previous_tx_id, distance_km, gap_seconds, speed_kmh FROM legs
