-- The list of places after each step, for every row of `settings`.
WITH RECURSIVE steps AS (
  SELECT radius_km, max_places, memory_key, 0::BIGINT AS step,
         []::STRUCT(visits BIGINT, position BIGINT, lat DOUBLE, lon DOUBLE)[] AS places,
         []::BIGINT[] AS visits_before, []::BIGINT[] AS nearby_visits
  FROM (SELECT DISTINCT radius_km, max_places FROM settings), (SELECT DISTINCT memory_key FROM sequenced)
  UNION ALL
  SELECT radius_km, max_places, memory_key, step,
         CASE WHEN len(visited) > max_places THEN list_sort(visited)[2:] ELSE visited END,
         list_transform(known, lambda p: p.visits), list_transform(nearby, lambda p: p.visits)
  FROM (
    SELECT *,
           CASE WHEN len(nearby) = 0
                THEN list_append(known, {visits: 1::BIGINT, position: len(known) + 1, lat: lat, lon: lon})
                ELSE list_transform(known, lambda p: struct_update(
                       p, visits := p.visits + (p.position = nearby[1].position)::BIGINT)) END AS visited
    FROM (
      SELECT radius_km, max_places, t.memory_key, t.step, t.lat, t.lon, known,
             list_filter(known, lambda p:
               2 * 6371 * asin(sqrt(least(greatest(
                 sin((radians(t.lat) - radians(p.lat)) / 2) ^ 2
                 + cos(radians(p.lat)) * cos(radians(t.lat)) * sin((radians(t.lon) - radians(p.lon)) / 2) ^ 2,
                 0), 1))) <= radius_km) AS nearby
      FROM (SELECT *, list_transform(places, lambda p, i: struct_update(p, position := i)) AS known FROM steps) s
      JOIN sequenced t ON t.memory_key = s.memory_key AND t.step = s.step + 1))
)
SELECT * FROM steps JOIN sequenced USING (memory_key, step)
