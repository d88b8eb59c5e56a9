-- uses: first_events
SELECT date_trunc('minute', received_at) AS minute_start, source_type, count(*) AS event_count
FROM first_events
WHERE NOT is_rejected
GROUP BY 1, 2
