-- uses: archive_by_arrival as sequenced, default_settings as settings, place_steps
SELECT card_id, place_no, place.lat, place.lon, place.visits, place.visits >= 3 AS is_frequent
FROM (SELECT card_id, unnest(places) AS place, generate_subscripts(places, 1) AS place_no
      FROM (SELECT card_id, arg_max(places, step) AS places FROM place_steps GROUP BY card_id))
