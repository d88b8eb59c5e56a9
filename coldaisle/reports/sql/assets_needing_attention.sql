-- uses: racked_servers, unresolved_alerts
SELECT server_key, site_key, status, status <> 'active' AS not_active,
       last_seen_at < TIMESTAMPTZ '2025-03-31 23:30:00+00' AS stale, monitoring_status = 'unmonitored' AS unmonitored,
       coalesce(warranty_expiry <= DATE '2026-04-01', false) AS warranty_due, open_alerts > 0 AS alerting, open_alerts,
       row_number() OVER (ORDER BY status <> 'failed', status <> 'maintenance', open_alerts DESC, hostname, server_key)
           AS list_position
FROM (
    SELECT *, (SELECT count(*) FROM unresolved_alerts a WHERE a.server_key = s.server_key) AS open_alerts
    FROM racked_servers s
)
WHERE not_active OR stale OR unmonitored OR warranty_due OR alerting
