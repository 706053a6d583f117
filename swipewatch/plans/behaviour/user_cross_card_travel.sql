-- uses: usable
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, tx_id) AS step FROM usable WHERE user_id IS NOT NULL
), partners AS (
  SELECT t.tx_id, arg_max(o.tx_id, o.step) AS other_tx_id
  FROM ordered t
  JOIN ordered o ON o.user_id = t.user_id AND o.step < t.step AND o.card_id <> t.card_id
  GROUP BY t.tx_id
)
SELECT t.tx_id, t.user_id, t.card_id, other_tx_id, o.card_id AS other_card_id,
       2 * 6371 * asin(sqrt(least(greatest(
         sin((radians(t.lat) - radians(o.lat)) / 2) ^ 2
         + cos(radians(o.lat)) * cos(radians(t.lat)) * sin((radians(t.lon) - radians(o.lon)) / 2) ^ 2,
         0), 1))) AS distance_km,
       distance_km / nullif((epoch_us(t.ts) - epoch_us(o.ts)) / 3.6e9, 0) AS speed_kmh
FROM partners
JOIN usable t USING (tx_id)
JOIN usable o ON o.tx_id = other_tx_id
WHERE speed_kmh > 1000
