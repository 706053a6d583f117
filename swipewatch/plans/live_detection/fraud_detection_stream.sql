-- uses: messages_by_arrival as sequenced, all_rules
SELECT * FROM all_rules
