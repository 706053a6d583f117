-- uses: archive_then_messages as sequenced, all_rules
SELECT tx_id, alarm_type, card_id, ts FROM all_rules WHERE tx_id IS NOT NULL
