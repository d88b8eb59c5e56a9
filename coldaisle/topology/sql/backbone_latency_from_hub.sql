-- The cheapest walk of each length, up to the number of sites.
-- uses: backbone
WITH RECURSIVE circuits AS (
    SELECT unnest([source_site_key, target_site_key]) AS here, unnest([target_site_key, source_site_key]) AS there,
           latency_ms AS step
    FROM backbone
    WHERE status IN ('up', 'degraded')
), walks AS (
    SELECT site_key, 0::DECIMAL(18, 2) AS latency_ms, 0 AS hops FROM sites WHERE site_key = 'hub-0'
    UNION ALL
    SELECT there, min(latency_ms + step), hops + 1
    FROM walks JOIN circuits ON here = site_key
    WHERE hops < (SELECT count(*) FROM sites)
    GROUP BY there, hops
)
SELECT site_key, latency_ms, hops
FROM sites LEFT JOIN walks USING (site_key)
QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY latency_ms, hops) = 1
