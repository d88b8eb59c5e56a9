-- uses: sample_series
WITH lines AS (
    SELECT server_key, metric_name, count(*) AS points, regr_intercept(value, day) AS today,
           if(abs(regr_slope(value, day)) < 1e-9, 0, regr_slope(value, day)) AS slope_per_day,
           CASE WHEN min(value) = max(value) THEN NULL WHEN regr_r2(value, day) < 1e-9 THEN 0
                ELSE regr_r2(value, day) END AS confidence
    FROM (SELECT *, (epoch_us(observed_at) - epoch_us(TIMESTAMP '2025-04-01')) / 86400e6 AS day FROM sample_series)
    WHERE metric_name IN ('memory_utilization_percent', 'disk_utilization_percent')
    GROUP BY server_key, metric_name
    HAVING count(*) >= 3
)
SELECT server_key, metric_name, points, slope_per_day, today + slope_per_day AS predicted_value, confidence,
       if(slope_per_day > 0 AND predicted_value >= 85, greatest(0, 24 * (85 - today) / slope_per_day), NULL)
           AS hours_to_breach
FROM lines
