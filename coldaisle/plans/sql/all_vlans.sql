SELECT site_key, unnest(vlans, max_depth := 2) FROM sites
