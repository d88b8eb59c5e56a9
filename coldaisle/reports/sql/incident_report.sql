-- uses: incident_tracking
SELECT incident_key, started_at, site_id, severity, status, root_asset_id, correlated_event_count,
       coalesce(array_to_string(impacted_services, ', '), '') AS impacted_services,
       (correlation_confidence::DECIMAL(28, 12) * 100)::DECIMAL(18, 1) AS confidence_pct, summary,
       row_number() OVER (ORDER BY started_at DESC, incident_key) AS list_position
FROM incident_tracking
