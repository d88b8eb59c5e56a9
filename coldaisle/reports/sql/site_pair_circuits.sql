-- uses: backbone
SELECT least(source_site_key, target_site_key) AS site_a, greatest(source_site_key, target_site_key) AS site_b,
       count(*) AS circuits, count(*) FILTER (status = 'up') AS circuits_up,
       sum(bandwidth_bps)::BIGINT AS bandwidth_bps,
       list_sort(list_distinct(list(provider))) AS providers, list(link_key ORDER BY link_key) AS link_keys
FROM backbone
GROUP BY 1, 2
