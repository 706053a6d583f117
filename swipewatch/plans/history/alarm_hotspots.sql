-- uses: located_alarms
WITH RECURSIVE placed AS (
  SELECT card_id, floor(8 * lat)::BIGINT AS y, (floor(8 * lon)::BIGINT + 1440) % 2880 - 1440 AS x FROM located_alarms
), dense AS (
  SELECT y, x FROM placed GROUP BY y, x HAVING count(DISTINCT card_id) >= 3
), reach AS (
  SELECT y, x, [y, x] AS origin FROM dense
  UNION
  SELECT dense.y, dense.x, origin
  FROM reach
  JOIN dense ON dense.y BETWEEN reach.y - 1 AND reach.y + 1 AND abs(dense.x - reach.x) IN (0, 1, 2879)
)
SELECT area[1] AS lat_cell, area[2] AS lon_cell, count(DISTINCT [y, x]) AS cell_count, count(*) AS alarm_count,
       count(DISTINCT card_id) AS card_count
FROM placed
JOIN (SELECT y, x, min(origin) AS area FROM reach GROUP BY y, x) USING (y, x)
GROUP BY area
