-- uses: usable
WITH marked AS (
  SELECT *, received_at > lag(received_at) OVER (PARTITION BY card_id ORDER BY tx_id) + INTERVAL 72 HOURS AS was_idle
  FROM usable
), keyed AS (
  SELECT *, count(*) FILTER (was_idle) OVER (PARTITION BY card_id ORDER BY tx_id) || ' ' || card_id AS memory_key
  FROM marked
)
SELECT *, row_number() OVER (PARTITION BY memory_key ORDER BY tx_id) AS step FROM keyed
