-- uses: incident_alerts
WITH RECURSIVE kinds AS (
    SELECT alert_key, site_key, started_at, opened_at, entity_type || ':' || coalesce(metric_name, '') AS kind,
           started_at >= TIMESTAMPTZ '2025-03-25 00:00:00+00' AS is_held_out, severity
    FROM incident_alerts
), matches AS (
    SELECT site_key, started_at, []::VARCHAR[] AS pattern, started_at - INTERVAL 1 DAY AS ends_at,
           count(*) FILTER (NOT is_held_out) OVER () AS total, count(*) FILTER (NOT is_held_out) OVER () AS incidents,
           0::BIGINT AS without_last
    FROM (SELECT DISTINCT site_key, started_at, is_held_out FROM kinds)
    UNION ALL
    SELECT site_key, started_at, longer, ends_at, total,
           count(*) FILTER (NOT is_held_out) OVER (PARTITION BY longer) AS holders, incidents
    FROM (
        SELECT site_key, started_at, is_held_out, list_append(pattern, kind) AS longer, min(opened_at) AS ends_at,
               total, incidents
        FROM matches JOIN kinds USING (site_key, started_at)
        WHERE opened_at > matches.ends_at
        GROUP BY ALL)
    QUALIFY holders >= 3 AND 100 * holders >= total
), surest AS (
    SELECT site_key, started_at, ends_at AS opened_at, pattern[-1] AS kind, array_pop_back(pattern) AS follows,
           incidents / without_last AS confidence
    FROM matches
    WHERE len(pattern) > 1 AND 2 * incidents >= without_last
    QUALIFY row_number() OVER (
        PARTITION BY site_key, started_at, ends_at, kind ORDER BY confidence DESC, len(pattern), pattern) = 1
)
SELECT alert_key, site_key, started_at, opened_at, kind, is_held_out, follows, confidence,
       follows IS NULL OR severity = 'critical' AS needs_attention
FROM kinds LEFT JOIN surest USING (site_key, started_at, opened_at, kind)
