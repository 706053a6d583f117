-- uses: usable, final_bursts, location_profiles, fraud_detection_backfill
SELECT card_id, count(*) AS amount_count, sum(amount) AS amount_sum, any_value(recent_count) AS recent_count,
       max(tx_id) AS last_tx_id, arg_max(ts, tx_id) AS last_ts, arg_max(lat, tx_id) AS last_lat,
       arg_max(lon, tx_id) AS last_lon,
       (SELECT count(*) FROM location_profiles p WHERE p.card_id = latest.card_id) AS place_count,
       (SELECT count(*) FROM location_profiles p WHERE p.card_id = latest.card_id AND is_frequent) AS frequent_count,
       (SELECT count(*) FROM fraud_detection_backfill a WHERE a.card_id = latest.card_id) AS alarm_count
FROM (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY tx_id DESC) <= 30) latest
JOIN final_bursts USING (card_id)
GROUP BY card_id
