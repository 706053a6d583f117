-- uses: archive_by_time as sequenced, all_rules
SELECT * FROM all_rules
