SELECT row_number() OVER (ORDER BY is_total, alarm_type NULLS FIRST) AS row_no, *
FROM (SELECT alarm_type, grouping(alarm_type) = 1 AS is_total, count(*) AS alarm_count
      FROM alarm_history
      GROUP BY ROLLUP (alarm_type))
