-- uses: parsed_feed
WITH parents AS (
  SELECT topic, message_id, member.key AS field, member.type, member.value FROM parsed_feed, json_each(doc) AS member
), fields AS (
  SELECT topic, message_id, field, type FROM parents
  UNION ALL
  SELECT topic, message_id, field || '.' || child.key, child.type
  FROM (SELECT * FROM parents WHERE type = 'OBJECT') parent, json_each(parent.value) AS child
)
SELECT topic, field,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_kind,
       count(DISTINCT message_id) AS message_count, min(message_id) AS first_message_id
FROM fields
GROUP BY ALL
