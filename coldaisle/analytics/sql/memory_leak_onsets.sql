-- uses: server_samples
WITH readings AS (
    SELECT server_key, observed_at, observed_date, memory_utilization_percent AS value
    FROM server_samples
    WHERE value IS NOT NULL
), baselines AS (
    SELECT d.server_key, d.observed_date, median(value) AS baseline
    FROM (SELECT DISTINCT server_key, observed_date FROM readings) d
    JOIN readings r ON r.server_key = d.server_key AND d.observed_date - r.observed_date BETWEEN 1 AND 7
    GROUP BY ALL
), totals AS (
    SELECT *, sum(least(value - baseline - 5, 5)::DECIMAL(38, 6)) OVER (PARTITION BY server_key ORDER BY observed_at) AS total
    FROM readings JOIN baselines USING (server_key, observed_date)
), sums AS (
    -- A sum that is raised to 0 whenever it falls below is the plain total less its lowest point so far.
    SELECT *, total - least(0, min(total) OVER (PARTITION BY server_key ORDER BY observed_at)) AS cusum FROM totals
), runs AS (
    SELECT *, count(*) FILTER (cusum = 0) OVER (PARTITION BY server_key ORDER BY observed_at) AS run FROM sums
)
SELECT server_key, min(observed_at) AS onset_at, arg_min(baseline, observed_at) AS baseline_value,
       min(observed_at) FILTER (cusum > 15) AS detected_at, arg_min(value, observed_at) FILTER (cusum > 15) AS detected_value,
       max(value) AS peak_value, min(observed_at) FILTER (value >= 85) AS breach_at
FROM runs
WHERE cusum > 0
GROUP BY server_key, run
HAVING max(cusum) > 15
