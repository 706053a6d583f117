SELECT b.*, a.tx_id AS previous_tx_id, a.lat AS previous_lat, a.lon AS previous_lon,
       2 * 6371 * asin(sqrt(least(greatest(
         sin((radians(b.lat) - radians(a.lat)) / 2) ^ 2
         + cos(radians(a.lat)) * cos(radians(b.lat)) * sin((radians(b.lon) - radians(a.lon)) / 2) ^ 2,
         0), 1))) AS distance_km,
       abs(epoch_us(b.ts) - epoch_us(a.ts)) / 1e6 AS gap_seconds,
       CASE WHEN gap_seconds > 0 THEN distance_km / (gap_seconds / 3600) ELSE 0 END AS speed_kmh
FROM sequenced a
JOIN sequenced b ON b.memory_key = a.memory_key AND b.step = a.step + 1
