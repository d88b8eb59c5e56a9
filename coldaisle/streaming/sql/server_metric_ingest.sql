WITH flat AS MATERIALIZED (SELECT * EXCLUDE (metrics), metrics.* FROM server_metrics)
SELECT server_key, observed_at, make_timestamp(epoch_us(observed_at))::DATE AS observed_date, event_id, source,
       is_simulated, cpu_utilization_percent, memory_utilization_percent, disk_utilization_percent,
       storage_free_bytes, temperature_celsius, pue, available
FROM flat SEMI JOIN servers USING (server_key)
WHERE COLUMNS(*) IS NOT NULL
  AND COLUMNS('_percent$') BETWEEN 0 AND 100
  AND COLUMNS('_(iops|ms|1m|cfm|watts|minute|bytes|bps|seconds)$') >= 0
  AND pue >= 1
QUALIFY row_number() OVER (PARTITION BY server_key, observed_at ORDER BY msg_offset) = 1
