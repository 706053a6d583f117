-- uses: usable
SELECT tx_id, alarm_type, card_id, ts, amount
FROM (SELECT *, unnest([CASE WHEN amount > card_limit THEN 'AMOUNT_LIMIT_EXCEEDED' END,
                        CASE WHEN amount > 0.75 * card_limit AND amount <= card_limit THEN 'NEAR_LIMIT' END,
                        CASE WHEN amount <= 0 THEN 'NON_POSITIVE_AMOUNT' END,
                        CASE WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'OFF_MAP' END]) AS alarm_type
      FROM usable)
WHERE alarm_type IS NOT NULL
