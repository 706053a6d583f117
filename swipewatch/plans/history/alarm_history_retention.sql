-- uses: stored_alarms
SELECT row_number() OVER (ORDER BY alarm_type NULLS FIRST) AS row_no, alarm_type,
       count(*) FILTER (NOT is_expired) AS kept_count, min(ts) FILTER (NOT is_expired) AS oldest_kept_ts,
       count(*) FILTER (is_expired) AS expired_count, coalesce(sum(at_risk) FILTER (is_expired), 0) AS expired_money
FROM (SELECT *, coalesce(ts < TIMESTAMPTZ '2025-03-01 00:00:00Z', false) AS is_expired FROM stored_alarms)
GROUP BY alarm_type
