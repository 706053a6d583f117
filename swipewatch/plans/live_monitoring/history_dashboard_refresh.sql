-- uses: sent_alarms
SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, alarm_id DESC, origin) AS row_no, *,
       count(*) OVER (PARTITION BY alarm_type) AS type_total, count(*) OVER () AS history_total
FROM (SELECT 'history' AS origin, alarm_id, alarm_type, card_id, ts FROM alarm_history
      UNION ALL
      SELECT 'topic', alarm_id, alarm_type, card_id, ts FROM sent_alarms)
QUALIFY row_no <= 200
