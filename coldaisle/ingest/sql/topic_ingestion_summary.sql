-- uses: first_events
SELECT coalesce(topic, 'All') AS topic, count(*) AS events, count(*) FILTER (NOT is_rejected) AS published,
       count(*) FILTER (is_rejected) AS rejected, count(DISTINCT source_system) AS source_systems,
       count(*) FILTER (received_at > observed_at + INTERVAL 20 MINUTE) AS late,
       coalesce(sum(offsets - 1), 0)::BIGINT AS resends
FROM first_events e
JOIN (SELECT message_id, count(DISTINCT msg_offset) AS offsets FROM topic_events GROUP BY 1) USING (message_id)
GROUP BY ROLLUP (e.topic)
