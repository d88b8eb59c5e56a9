-- uses: all_racks, backbone
WITH facilities AS (
    SELECT site_key, concat_ws(', ', city, country) AS location,
           coalesce(attributes ->> 'tier', 'Not classified') AS tier,
           (SELECT count(DISTINCT room_key) FROM all_racks r WHERE r.site_key = s.site_key) AS rooms,
           len(racks) AS racks, facility_power_capacity_kw AS capacity, facility_power_used_kw AS used, pue,
           (SELECT count(*) FROM backbone WHERE s.site_key IN (source_site_key, target_site_key)) AS dci_links,
           (SELECT count(*) FROM backbone b WHERE s.site_key IN (source_site_key, target_site_key) AND b.status <> 'up')
               AS dci_links_at_risk
    FROM sites s
), with_total AS (
    SELECT * FROM facilities
    UNION ALL
    SELECT 'All', NULL, NULL, coalesce(sum(rooms), 0)::BIGINT, coalesce(sum(racks), 0)::BIGINT,
           sum(capacity), sum(used), (((sum(pue) * 1000)::BIGINT // count(pue)) * 0.001)::DECIMAL(4, 2),
           (SELECT count(*) FROM backbone), (SELECT count(*) FROM backbone WHERE status <> 'up')
    FROM facilities
)
SELECT site_key, location, tier, rooms, racks,
       (capacity * 0.001)::DECIMAL(18, 2) AS capacity_mw, (used * 0.001)::DECIMAL(18, 2) AS used_mw,
       (((used * 100)::BIGINT * 10000 // nullif(capacity * 100, 0)::BIGINT) * 0.01)::DECIMAL(18, 1) AS load_pct,
       pue, dci_links, dci_links_at_risk
FROM with_total
