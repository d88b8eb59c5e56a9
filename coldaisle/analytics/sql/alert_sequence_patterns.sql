-- uses: incident_alerts
WITH RECURSIVE kinds AS (
    SELECT site_key, started_at, opened_at, entity_type || ':' || coalesce(metric_name, '') AS kind FROM incident_alerts
), matches AS (
    SELECT site_key, started_at, []::VARCHAR[] AS pattern, started_at - INTERVAL 1 DAY AS ends_at,
           count(*) OVER () AS total, count(*) OVER () AS incidents, 0::BIGINT AS without_last
    FROM (SELECT DISTINCT site_key, started_at FROM kinds)
    UNION ALL
    SELECT site_key, started_at, longer, ends_at, total, count(*) OVER (PARTITION BY longer) AS holders, incidents
    FROM (
        SELECT site_key, started_at, list_append(pattern, kind) AS longer, min(opened_at) AS ends_at, total, incidents
        FROM matches JOIN kinds USING (site_key, started_at)
        WHERE opened_at > matches.ends_at
        GROUP BY ALL)
    QUALIFY holders >= 3 AND 100 * holders >= total
)
SELECT DISTINCT pattern, len(pattern)::INT AS pattern_length, incidents, incidents / total AS support,
       incidents / without_last AS confidence
FROM matches
WHERE len(pattern) > 1
