-- uses: archive_by_arrival as sequenced, limit_rule
SELECT * FROM limit_rule
