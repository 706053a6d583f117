-- uses: located_alarms
WITH RECURSIVE sightings AS (
  SELECT DISTINCT card_id, alarm_date, floor(128 * lat) AS lat_spot, floor(128 * lon) AS lon_spot FROM located_alarms
), links AS (
  SELECT DISTINCT a.card_id, b.card_id AS other
  FROM sightings a
  JOIN sightings b USING (alarm_date, lat_spot, lon_spot)
  WHERE a.card_id <> b.card_id
), reach AS (
  SELECT card_id, card_id AS reached FROM links
  UNION
  SELECT links.card_id, reached FROM links JOIN reach ON reach.card_id = links.other
)
SELECT card_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY card_id
