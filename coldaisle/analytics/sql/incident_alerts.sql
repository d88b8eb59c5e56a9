-- uses: placed_alerts
WITH starts AS (
    SELECT site_key, opened_at AS started_at
    FROM (SELECT DISTINCT site_key, opened_at FROM placed_alerts)
    QUALIFY coalesce(opened_at > lag(opened_at) OVER (PARTITION BY site_key ORDER BY opened_at) + INTERVAL 15 MINUTE, true)
)
SELECT a.*, started_at
FROM placed_alerts a ASOF JOIN starts s ON s.site_key = a.site_key AND a.opened_at >= s.started_at
