-- uses: archive_by_arrival as sequenced, travel_rule
SELECT * FROM travel_rule
