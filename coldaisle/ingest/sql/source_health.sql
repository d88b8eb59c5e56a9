-- uses: first_events
SELECT source_type, source_system, count(*) FILTER (NOT is_rejected) AS published,
       count(*) FILTER (is_rejected) AS rejected, max(received_at) AS last_received_at,
       max(received_at) FILTER (NOT is_rejected) AS last_published_at, max(error) AS greatest_error,
       last(error ORDER BY received_at, msg_offset) FILTER (error IS NOT NULL) AS most_recent_error
FROM (SELECT *, if(is_rejected, payload ->> 'error_message', NULL) AS error FROM first_events)
GROUP BY source_type, source_system
