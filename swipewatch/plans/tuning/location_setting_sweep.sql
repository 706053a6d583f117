-- uses: archive_by_arrival as sequenced, place_settings as settings, place_steps
SELECT radius_km, max_places, min_visits,
       count(*) FILTER (is_flagged) AS alarm_count, count(DISTINCT card_id) FILTER (is_flagged) AS card_count,
       count(*) FILTER (is_flagged AND anomaly_type = 'LOCATION') AS hit_count,
       count(*) FILTER (NOT is_flagged AND anomaly_type = 'LOCATION') AS missed_count
FROM (SELECT *, coalesce(list_max(visits_before), 0) >= min_visits
                AND coalesce(list_max(nearby_visits), 0) < min_visits AS is_flagged
      FROM settings LEFT JOIN place_steps USING (radius_km, max_places))
GROUP BY ALL
