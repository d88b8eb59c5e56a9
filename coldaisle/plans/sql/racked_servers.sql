-- uses: all_racks
SELECT s.*, r.site_key, r.site_name, r.rack_key, r.name AS rack_name
FROM servers s JOIN all_racks r USING (rack_id)
