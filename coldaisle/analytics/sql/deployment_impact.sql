-- uses: first_events
WITH readings AS (
    SELECT asset_id, observed_at AS read_at, try_cast(payload ->> 'error_rate_percent' AS DOUBLE) AS rate
    FROM first_events
    WHERE topic = 'application.metrics'
)
SELECT message_id, d.asset_id AS application_key, observed_at AS deployed_at,
       count(rate) FILTER (read_at <= observed_at) AS readings_before,
       count(rate) FILTER (read_at > observed_at) AS readings_after,
       avg(rate) FILTER (read_at <= observed_at) AS error_rate_before,
       avg(rate) FILTER (read_at > observed_at) AS error_rate_after
FROM first_events d
LEFT JOIN readings r
    ON r.asset_id = d.asset_id AND read_at > observed_at - INTERVAL 1 HOUR AND read_at <= observed_at + INTERVAL 1 HOUR
WHERE event_type = 'application.deployed' AND d.asset_id IS NOT NULL
GROUP BY 1, 2, 3
