-- uses: all_racks, racked_servers, placed_vms
SELECT * EXCLUDE (also)
FROM (
    SELECT 'site', site_key, name, health_status, NULL, NULL FROM sites
    UNION ALL SELECT 'rack', rack_key, name, health_status, site_key, NULL FROM all_racks
    UNION ALL SELECT 'server', server_key, hostname, health_status, rack_key, NULL FROM racked_servers
    UNION ALL SELECT 'virtual_machine', vm_key, name, health_status, server_key, hostname FROM placed_vms
    UNION ALL SELECT 'application', application_key, name, status, environment, NULL FROM applications
) entities(entity_type, entity_key, display_name, status, parent, also)
WHERE entity_key ILIKE '%Re_ay%' OR display_name ILIKE '%Re_ay%' OR also ILIKE '%Re_ay%'
