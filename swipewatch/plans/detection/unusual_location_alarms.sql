-- uses: archive_by_arrival as sequenced, place_rule
SELECT * FROM place_rule
