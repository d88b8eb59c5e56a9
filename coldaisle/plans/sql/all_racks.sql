SELECT site_key, name AS site_name, unnest(racks, max_depth := 2) FROM sites
