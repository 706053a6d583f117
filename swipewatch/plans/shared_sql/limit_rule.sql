SELECT tx_id, 'AMOUNT_LIMIT_EXCEEDED' AS alarm_type, card_id, ts, amount AS attempted_amount,
       card_limit AS available_limit
FROM sequenced
WHERE amount > card_limit
