-- uses: later_messages_by_arrival as sequenced, all_rules
SELECT alarm_type, card_id, ts, count(*) AS alarm_count FROM all_rules GROUP BY ALL
