-- uses: all_edges, incident_alerts
WITH RECURSIVE edges AS (
    SELECT DISTINCT
           regexp_replace(COLUMNS('^(source|target)_type$'), '^(router|firewall|l3_switch|access_switch)$', 'network_device'),
           source_key, target_key
    FROM all_edges
    WHERE all_edges.target_type IN ('firewall', 'l3_switch', 'vlan', 'server', 'vm')
), moves AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY target_type, target_key) AS chance
    FROM (SELECT *, 1 / count(*) OVER (PARTITION BY source_type, source_key) AS weight FROM edges)
), walks AS (
    SELECT DISTINCT site_key, started_at, entity_type AS asset_type, entity_key AS asset_key, true AS alerting,
           1::DOUBLE AS visits
    FROM incident_alerts
    WHERE entity_type IN ('server', 'vm')
    UNION ALL
    SELECT site_key, started_at, source_type, source_key, false, visits * 0.85 * chance
    FROM walks JOIN moves ON target_type = asset_type AND target_key = asset_key
), scores AS (
    SELECT site_key, started_at, asset_type, asset_key, bool_or(alerting) AS alerting,
           sum(visits) / sum(sum(visits)) OVER (PARTITION BY site_key, started_at) AS score
    FROM walks
    GROUP BY site_key, started_at, asset_type, asset_key
)
SELECT *, (row_number() OVER (PARTITION BY site_key, started_at ORDER BY round(score, 6) DESC, asset_type, asset_key))::INT
              AS cause_rank
FROM scores
