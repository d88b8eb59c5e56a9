-- uses: all_edges
SELECT site_key, e.* EXCLUDE (site_key), name AS site_name FROM all_edges e LEFT JOIN sites USING (site_key)
