-- uses: connected_servers
SELECT rack_id, site_key, count(*) AS servers, count(*) FILTER (is_critical) AS critical_servers,
       count(*) FILTER (state = 3) AS down_servers, count(*) FILTER (state = 2) AS warning_servers,
       count(*) FILTER (state = 1) AS up_servers, ['up', 'warning', 'down'][max(state)] AS rack_state,
       sum(open_alerts)::BIGINT AS open_alerts
FROM (
    SELECT *, CASE WHEN is_critical OR available IS FALSE THEN 3 WHEN is_impaired THEN 2 ELSE 1 END AS state
    FROM connected_servers
)
GROUP BY rack_id, site_key
