-- uses: usable
SELECT card_id, count(*) AS transaction_count, row_number() OVER by_traffic AS card_rank,
       sum(count(*)) OVER by_traffic / sum(count(*)) OVER () AS cumulative_share, count(*) >= 12 AS is_warm
FROM usable
GROUP BY card_id
WINDOW by_traffic AS (ORDER BY count(*) DESC, card_id)
