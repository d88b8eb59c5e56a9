WITH unhealthy AS (
    SELECT 'server' AS entity_type, server_key AS entity_key, health_status, 'health_score' AS metric_name,
           if(health_status = 'critical', 20, 65)::DOUBLE AS metric_value, 75::DOUBLE AS threshold_value
    FROM servers
    UNION ALL
    SELECT 'vm', vm_key, health_status, 'resource_utilization_pct',
           greatest(cpu_utilization_pct, memory_utilization_pct, storage_utilization_pct), 80
    FROM virtual_machines
), raised AS (
    SELECT *, 'alert-' || entity_type || '-' || entity_key AS alert_key,
           if(health_status = 'critical', 'critical', 'warning') AS severity,
           TIMESTAMPTZ '2025-04-01 00:00:00+00' AS opened_at
    FROM unhealthy
    WHERE health_status <> 'healthy'
)
SELECT alert_key, entity_type, entity_key, severity, status, metric_name, metric_value, threshold_value, opened_at,
       resolved_at, 'untouched' AS outcome
FROM alerts ANTI JOIN raised USING (alert_key)
UNION ALL
SELECT alert_key, a.entity_type, a.entity_key, r.severity, 'open', a.metric_name, a.metric_value, a.threshold_value,
       r.opened_at, resolved_at, 'reopened'
FROM alerts a JOIN raised r USING (alert_key)
UNION ALL
SELECT alert_key, entity_type, entity_key, severity, 'open', metric_name, metric_value, threshold_value, opened_at,
       NULL, 'opened'
FROM raised ANTI JOIN alerts USING (alert_key)
