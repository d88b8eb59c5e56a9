-- uses: first_events
SELECT message_id, msg_offset AS first_offset, topic, event_type, asset_id, observed_at, received_at,
       if(is_rejected, 'rejected', 'published') AS status, if(is_rejected, NULL, received_at) AS published_at, payload
FROM first_events
