-- uses: root_cause_ingest
SELECT event_id, generated_at, site_id, incident_key, root_asset_id, probable_cause,
       (confidence::DECIMAL(28, 12) * 100)::DECIMAL(18, 1) AS confidence_pct, service_impact,
       coalesce(array_to_string(evidence, '; '), '') AS evidence, recommendation,
       row_number() OVER (ORDER BY generated_at DESC, event_id) AS list_position
FROM root_cause_ingest
