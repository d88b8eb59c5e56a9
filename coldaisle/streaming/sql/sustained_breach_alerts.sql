-- uses: sample_series
WITH marked AS (
    SELECT *, lead(observed_at) OVER in_order AS next_at, sum((value < 85)::INT) OVER in_order AS run
    FROM sample_series
    WHERE metric_name = 'memory_utilization_percent'
    WINDOW in_order AS (PARTITION BY server_key ORDER BY observed_at)
)
SELECT server_key, min(observed_at) AS started_at, list(observed_at ORDER BY observed_at)[3] AS opened_at,
       max(observed_at) AS last_breach_at, last(next_at ORDER BY observed_at) AS resolved_at,
       count(*) AS sample_count, max(value) AS peak_value
FROM marked
WHERE value >= 85
GROUP BY server_key, run
HAVING count(*) >= 3
