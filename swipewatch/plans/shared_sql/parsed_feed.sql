-- DuckDB also accepts NaN, Infinity and trailing commas, so those are looked for outside the strings.
SELECT *,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
             AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
            THEN payload END::JSON AS doc
FROM (SELECT 'raw_transactions' AS topic, * FROM transaction_messages
      UNION ALL BY NAME
      SELECT 'alarms' AS topic, * FROM alarm_messages)
