-- uses: site_overview
SELECT site_key, name, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, rack_count, server_count
FROM site_overview
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
