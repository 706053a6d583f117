-- uses: usable
SELECT tx_id, card_id, count(*) OVER ten_seconds AS count_10s, count(*) OVER one_hour AS count_1h,
       count(*) OVER one_day AS count_24h, sum(amount) OVER one_hour AS amount_1h,
       sum(amount) OVER one_day AS amount_24h, max(amount) OVER one_day AS max_amount_24h
FROM usable
WINDOW ten_seconds AS (PARTITION BY card_id ORDER BY epoch_us(ts) RANGE 10000000 PRECEDING),
       one_hour AS (PARTITION BY card_id ORDER BY epoch_us(ts) RANGE 3600000000 PRECEDING),
       one_day AS (PARTITION BY card_id ORDER BY epoch_us(ts) RANGE 86400000000 PRECEDING)
