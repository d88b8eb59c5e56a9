WITH heartbeats AS (
    SELECT server_key, observed_at, lag(observed_at) OVER own AS previous, lead(observed_at) OVER own AS resolved_at,
           coalesce(lead(observed_at) OVER own, max(observed_at) OVER ()) AS silent_until
    FROM (SELECT DISTINCT server_key, observed_at FROM server_metrics)
    WINDOW own AS (PARTITION BY server_key ORDER BY observed_at)
)
SELECT server_key, observed_at AS last_heard_at, observed_at + INTERVAL 20 MINUTE AS opened_at, resolved_at,
       if(resolved_at IS NULL, 'open', 'resolved') AS status,
       (epoch_us(silent_until) - epoch_us(observed_at)) // 1000000 AS silent_seconds
FROM heartbeats
WHERE previous >= observed_at - INTERVAL 20 MINUTE AND silent_until > observed_at + INTERVAL 20 MINUTE
