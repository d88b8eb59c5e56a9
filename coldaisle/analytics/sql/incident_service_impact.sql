-- uses: incident_alerts, correlate_incidents, rank_root_causes, hosting_edges, application_edges
WITH RECURSIVE edges AS (
    SELECT * FROM hosting_edges UNION ALL SELECT * FROM application_edges
), affected AS (
    SELECT site_key, started_at, entity_type, entity_key FROM incident_alerts WHERE entity_type IN ('server', 'vm')
    UNION
    SELECT site_key, started_at, 'server', s.server_key
    FROM incident_alerts JOIN servers s USING (rack_id) WHERE entity_type = 'rack'
), reached AS (
    SELECT * FROM affected
    UNION
    SELECT r.site_key, started_at, target_type, target_key
    FROM reached r JOIN edges ON source_type = entity_type AND source_key = entity_key
), services AS (
    SELECT site_key, started_at, list(entity_key ORDER BY entity_key) AS impacted
    FROM reached
    WHERE entity_type = 'business_service'
    GROUP BY site_key, started_at
)
SELECT site_key, started_at, alert_count, entity_type AS root_entity_type, entity_key AS root_entity_key, confidence,
       coalesce(impacted, []) AS impacted_services
FROM correlate_incidents JOIN rank_root_causes USING (site_key, started_at) LEFT JOIN services USING (site_key, started_at)
WHERE cause_rank = 1
