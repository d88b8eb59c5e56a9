-- uses: first_events
SELECT message_id, (row_number() OVER (ORDER BY received_at DESC, msg_offset DESC))::INT AS list_position,
       received_at, source_type, source_system, topic, event_type,
       coalesce(site_id, '') AS site_id, coalesce(asset_id, '') AS asset_id,
       if(is_simulated, 'Simulated', 'Live') AS data_type, if(is_rejected, 'rejected', 'published') AS status
FROM first_events
QUALIFY list_position <= 200
