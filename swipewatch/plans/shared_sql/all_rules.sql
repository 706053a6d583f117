-- uses: limit_rule, zscore_rule, travel_rule, place_rule, burst_rule
SELECT * FROM limit_rule
UNION ALL BY NAME SELECT * FROM zscore_rule
UNION ALL BY NAME SELECT * FROM travel_rule
UNION ALL BY NAME SELECT * FROM place_rule
UNION ALL BY NAME SELECT * FROM burst_rule
