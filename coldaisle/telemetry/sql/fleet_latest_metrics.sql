-- uses: server_samples, racked_servers
SELECT coalesce(site_key, 'All') AS site_key, observed_at, count(*) AS servers,
       avg(cpu_utilization_percent) AS cpu_utilization_percent,
       avg(memory_utilization_percent) AS memory_utilization_percent,
       avg(pue) AS pue, avg(uptime_percent) AS uptime_percent
FROM server_samples JOIN racked_servers s USING (server_key)
GROUP BY observed_at, ROLLUP (s.site_key)
QUALIFY observed_at = max(observed_at) OVER (PARTITION BY s.site_key)
