-- uses: archive_by_active_period as sequenced, all_rules
SELECT tx_id, alarm_type, card_id, ts FROM all_rules
