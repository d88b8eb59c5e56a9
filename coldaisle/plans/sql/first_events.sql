SELECT *, event_type = 'ingestion.event_rejected' AS is_rejected
FROM topic_events
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY msg_offset) = 1
