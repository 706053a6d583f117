-- uses: archive_by_arrival as sequenced, zscore_rule
SELECT * FROM zscore_rule
