-- uses: archive_by_arrival as sequenced, burst_rule
SELECT * FROM burst_rule
