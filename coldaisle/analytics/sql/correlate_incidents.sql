-- uses: incident_alerts
SELECT site_key, started_at, max(opened_at) AS last_alert_at, count(*) AS alert_count,
       count(DISTINCT (entity_type, entity_key)) AS asset_count,
       arg_max(severity, list_position(['info', 'warning', 'critical'], severity)) AS severity,
       if(bool_and(status = 'resolved'), 'resolved', 'open') AS status
FROM incident_alerts
GROUP BY site_key, started_at
