-- uses: incident_alerts
WITH members AS (
    SELECT site_key, started_at, entity_type, entity_key, rack_id, server_key, min(opened_at) AS first_alert_at
    FROM incident_alerts
    GROUP BY ALL
), explained AS (
    SELECT site_key, started_at, entity_type, entity_key, first_alert_at,
           (SELECT count(*) - 1 FROM members below
            WHERE below.site_key = m.site_key AND below.started_at = m.started_at
              AND m.entity_key = CASE m.entity_type WHEN 'site' THEN below.site_key WHEN 'rack' THEN below.rack_id
                  WHEN 'server' THEN below.server_key WHEN below.entity_type THEN below.entity_key END
           ) AS explained_assets
    FROM members m
)
SELECT *,
       (row_number() OVER (incident ORDER BY explained_assets DESC, first_alert_at, entity_type, entity_key))::INT
           AS cause_rank,
       (explained_assets + 1) / count(*) OVER incident AS confidence
FROM explained
WINDOW incident AS (PARTITION BY site_key, started_at)
