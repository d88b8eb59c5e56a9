-- uses: finding_events
SELECT sent.incident_key AS incident_key, message_id AS event_id, observed_at AS started_at, site_id,
       sent.severity AS severity, first(sent.status) OVER latest_first AS status, sent.root_asset_id AS root_asset_id,
       (first(sent.correlated_event_count) OVER latest_first)::INT AS correlated_event_count,
       from_json(sent.impacted_services, '["VARCHAR"]') AS impacted_services, sent.summary AS summary,
       sent.correlation_confidence::DOUBLE AS correlation_confidence
FROM finding_events
WHERE event_type = 'incident.correlated' AND is_valid
WINDOW latest_first AS (PARTITION BY sent.incident_key ORDER BY msg_offset DESC)
QUALIFY row_number() OVER (PARTITION BY sent.incident_key ORDER BY msg_offset) = 1
