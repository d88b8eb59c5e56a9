-- uses: rack_overview, server_overview, vm_overview
SELECT 'rack' AS asset_type, count(*) AS assets, count(*) FILTER (health_status <> 'healthy') AS unhealthy,
       coalesce(sum(open_alerts), 0)::BIGINT AS open_alerts, NULL AS cpu_mean, NULL AS memory_mean
FROM rack_overview
UNION ALL
SELECT 'server', count(*), count(*) FILTER (health_status <> 'healthy'), coalesce(sum(open_alerts), 0)::BIGINT,
       avg(cpu_utilization_percent), avg(memory_utilization_percent)
FROM server_overview
UNION ALL
SELECT 'vm', count(*), count(*) FILTER (v.health_status <> 'healthy'), coalesce(sum(open_alerts), 0)::BIGINT,
       avg(v.cpu_utilization_pct), avg(v.memory_utilization_pct)
FROM vm_overview JOIN virtual_machines v USING (vm_key)
