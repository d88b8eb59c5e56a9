-- uses: sample_series
WITH compared AS (
    SELECT server_key, metric_name, observed_at, value AS actual_value,
           list(value) OVER (PARTITION BY server_key, metric_name ORDER BY observed_at
                             ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS earlier
    FROM sample_series
    WHERE metric_name <> 'disk_utilization_percent'
    QUALIFY len(earlier) = 24 AND list_min(earlier) < list_max(earlier)
)
SELECT * EXCLUDE (earlier), list_avg(earlier) AS baseline_value,
       abs(actual_value - baseline_value) / nullif(list_stddev_samp(earlier), 0) AS anomaly_score,
       if(round(anomaly_score, 6) > 6, 'critical', 'warning') AS severity
FROM compared
WHERE round(anomaly_score, 6) > 4
