-- uses: usable
WITH homes AS (
  SELECT DISTINCT card_id, home_location.lat, home_location.lon
  FROM cards
  WHERE isfinite(home_location.lat) AND isfinite(home_location.lon)
), measured AS (
  SELECT anomaly_type, CASE WHEN h.card_id IS NOT NULL THEN
         2 * 6371 * asin(sqrt(least(greatest(
           sin((radians(t.lat) - radians(h.lat)) / 2) ^ 2
           + cos(radians(h.lat)) * cos(radians(t.lat)) * sin((radians(t.lon) - radians(h.lon)) / 2) ^ 2,
           0), 1))) END AS km
  FROM usable t
  LEFT JOIN homes h ON h.card_id = t.card_id
)
SELECT coalesce(anomaly_type, 'NONE') AS anomaly_type,
       CASE WHEN km <= 50 THEN 'home' WHEN km <= 500 THEN 'regional' WHEN km > 500 THEN 'far'
            ELSE 'no_home' END AS band,
       count(*) AS transaction_count, avg(km) AS mean_km, max(km) AS max_km
FROM measured
GROUP BY ALL
