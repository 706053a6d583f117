-- uses: usable
SELECT least(greatest(floor(lat), -90), 89)::BIGINT AS lat_cell,
       ((floor(lon) % 360 + 540) % 360 - 180)::BIGINT AS lon_cell,
       count(*) AS transaction_count, count(DISTINCT card_id) AS card_count,
       count(*) FILTER (is_anomaly) AS anomaly_count, sum(amount) AS amount_total
FROM usable
GROUP BY ALL
