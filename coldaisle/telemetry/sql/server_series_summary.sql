-- uses: sample_series
SELECT server_key, metric_name, count(*) AS points, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, arg_max(value, observed_at) AS latest_value, max(observed_at) AS latest_at
FROM sample_series
WHERE observed_at BETWEEN TIMESTAMPTZ '2025-03-28 00:00:00+00' AND TIMESTAMPTZ '2025-04-01 00:00:00+00'
GROUP BY server_key, metric_name
