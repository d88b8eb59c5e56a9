-- uses: finding_events
SELECT message_id AS event_id, sent.incident_key AS incident_key, observed_at AS generated_at, site_id,
       sent.root_asset_id AS root_asset_id, sent.probable_cause AS probable_cause,
       sent.confidence::DOUBLE AS confidence, sent.service_impact AS service_impact,
       from_json(sent.evidence, '["VARCHAR"]') AS evidence, sent.recommendation AS recommendation
FROM finding_events
WHERE event_type = 'rca.completed' AND is_valid
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY msg_offset) = 1
