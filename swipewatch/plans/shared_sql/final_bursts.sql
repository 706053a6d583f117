-- uses: archive_by_arrival as sequenced, default_settings as settings, burst_steps
SELECT card_id, arg_max(CASE WHEN len(times) > 4 THEN 0 ELSE len(times) END, step) AS recent_count
FROM burst_steps
GROUP BY card_id
