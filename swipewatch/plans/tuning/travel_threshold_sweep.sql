-- uses: usable, travel_legs
WITH settings AS (
  SELECT *
  FROM unnest([250, 500, 1000, 2000]::BIGINT[]) AS speeds(max_speed_kmh),
       unnest([0, 5, 50, 500]::BIGINT[]) AS distances(min_distance_km)
)
SELECT max_speed_kmh, min_distance_km,
       count(*) FILTER (is_flagged) AS alarm_count, count(DISTINCT card_id) FILTER (is_flagged) AS card_count,
       count(*) FILTER (is_flagged AND anomaly_type = 'LOCATION') AS hit_count,
       count(*) FILTER (NOT is_flagged AND anomaly_type = 'LOCATION') AS missed_count
FROM (SELECT max_speed_kmh, min_distance_km, usable.card_id, anomaly_type,
             coalesce(speed_kmh > max_speed_kmh AND distance_km >= min_distance_km, false) AS is_flagged
      FROM settings LEFT JOIN usable ON true LEFT JOIN travel_legs USING (tx_id))
GROUP BY ALL
