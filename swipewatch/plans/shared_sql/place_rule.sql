-- uses: default_settings as settings, place_steps
SELECT tx_id, 'UNUSUAL_LOCATION' AS alarm_type, card_id, ts, lat AS current_lat, lon AS current_lon,
       len(list_filter(visits_before, lambda visits: visits >= 3)) AS frequent_locations,
       'Far from all frequent locations of this card' AS note
FROM place_steps
WHERE list_max(visits_before) >= 3 AND coalesce(list_max(nearby_visits), 0) < 3
