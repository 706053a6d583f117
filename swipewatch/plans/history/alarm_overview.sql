-- uses: stored_alarms
SELECT count(*) AS alarm_count, coalesce(fsum(at_risk), 0) AS money_at_risk, coalesce(max(abs_z), 0) AS max_abs_z,
       format('${:,.2f}', floor(100 * money_at_risk + 0.500001) / 100) AS money_text,
       format('{:.2f}', floor(100 * max_abs_z + 0.500001) / 100) AS z_text
FROM stored_alarms
