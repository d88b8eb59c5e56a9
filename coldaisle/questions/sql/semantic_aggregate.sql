-- uses: placed_vms
WITH groups AS (
    SELECT site_key, backup_status,
           unnest(['count', 'distinct_count', 'sum', 'avg', 'min', 'max']) AS metric,
           unnest([count(*), count(DISTINCT owner_key), sum(vcpu_count), avg(cpu_utilization_pct),
                   min(uptime_pct), max(memory_bytes)]::DOUBLE[]) AS value
    FROM placed_vms
    WHERE status = 'running' AND vcpu_count > 1
    GROUP BY site_key, backup_status
)
SELECT metric, site_key, backup_status, value
FROM groups
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY value DESC, site_key, backup_status) <= 25
