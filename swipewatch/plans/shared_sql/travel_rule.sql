-- uses: legs
SELECT tx_id, 'IMPOSSIBLE_TRAVEL' AS alarm_type, card_id, ts, floor(100 * speed_kmh + 0.500001) / 100 AS speed_kmh,
       previous_lat, previous_lon, lat AS current_lat, lon AS current_lon
FROM legs
WHERE legs.speed_kmh > 1000
