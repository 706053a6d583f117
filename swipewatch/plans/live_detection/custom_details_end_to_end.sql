-- uses: ingest_transactions
SELECT tx_id, alarm_type, card_id, ts, 'details.' || name AS field, number_value, text_value, flag_value
FROM ingest_transactions, LATERAL (
  VALUES ('AMOUNT_LIMIT_EXCEEDED', amount > card_limit, 'attempted_amount', amount, NULL, NULL),
         ('AMOUNT_LIMIT_EXCEEDED', amount > card_limit, 'available_limit', card_limit, NULL, NULL),
         ('NEAR_LIMIT', amount > 0.75 * card_limit AND amount <= card_limit, 'headroom', card_limit - amount, NULL, NULL),
         ('NON_POSITIVE_AMOUNT', amount <= 0, 'amount', amount, NULL, NULL),
         ('NON_POSITIVE_AMOUNT', amount <= 0, 'is_refund', NULL, NULL, amount < 0),
         ('OFF_MAP', abs(lat) > 90 OR abs(lon) > 180, 'holder', NULL, user_id, NULL),
         ('OFF_MAP', abs(lat) > 90 OR abs(lon) > 180, 'position.lat', lat, NULL, NULL),
         ('OFF_MAP', abs(lat) > 90 OR abs(lon) > 180, 'position.lon', lon, NULL, NULL)
) AS details(alarm_type, fires, name, number_value, text_value, flag_value)
WHERE fires AND (number_value IS NOT NULL OR text_value IS NOT NULL OR flag_value IS NOT NULL)
