SELECT a.* EXCLUDE (place), place.is_primary, s.site_key, s.name AS site_name,
       CASE criticality WHEN 'critical' THEN 1 WHEN 'high' THEN 2 ELSE 3 END AS criticality_rank
FROM (SELECT *, unnest(hosting) AS place FROM applications) a JOIN sites s ON s.site_key = place.site_key
