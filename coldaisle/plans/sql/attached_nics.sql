-- uses: racked_servers
SELECT server_key, site_key, rack_key, health_status AS server_health, nic.*
FROM (SELECT *, unnest(nics) AS nic FROM racked_servers)
WHERE nic.switch_key IS NOT NULL
