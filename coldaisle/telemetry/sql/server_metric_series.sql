-- uses: sample_series, racked_servers
SELECT site_key, server_key, observed_at, metric_name, value
FROM sample_series JOIN racked_servers USING (server_key)
WHERE observed_at BETWEEN TIMESTAMPTZ '2025-03-28 00:00:00+00' AND TIMESTAMPTZ '2025-04-01 00:00:00+00'
