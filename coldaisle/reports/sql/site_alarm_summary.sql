-- uses: connected_servers
SELECT site_key, count(*) AS servers, count(*) FILTER (is_critical) AS critical_servers,
       count(*) FILTER (is_impaired AND NOT is_critical) AS warning_servers, sum(open_alerts)::BIGINT AS open_alerts
FROM connected_servers
GROUP BY site_key
