-- uses: all_edges
SELECT relationship_type, status, count(*) AS edge_count, count(DISTINCT (source_type, source_key)) AS source_count,
       count(DISTINCT (target_type, target_key)) AS target_count, count(DISTINCT site_key) AS site_count,
       count(*) - count(site_key) AS edges_without_site
FROM all_edges
GROUP BY relationship_type, status
