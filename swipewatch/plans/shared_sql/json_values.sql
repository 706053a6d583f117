-- uses: parsed_feed
-- One row per readable message and scalar in it, and one for the message itself.
SELECT topic, message_id, topic_partition, message_key, received_at, payload, node.fullkey AS path,
       CASE WHEN node.type = 'VARCHAR' THEN node.atom ->> '$' END AS text,
       CASE WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST(node.atom AS DOUBLE))
            THEN TRY_CAST(node.atom AS DOUBLE) END AS number,
       CASE WHEN node.type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(node.atom AS BIGINT) END AS whole,
       CASE WHEN node.type = 'BOOLEAN' THEN TRY_CAST(node.atom AS BOOLEAN) END AS truth,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(text AS TIMESTAMPTZ) END AS instant
FROM parsed_feed, json_tree(doc) AS node
WHERE doc IS NOT NULL
