SELECT vm_key, server_key, v.owner_key AS previous_owner_key,
       coalesce(s.owner_key, v.owner_key, 'unassigned') AS owner_key,
       CASE WHEN s.owner_key IS NOT NULL THEN 'host' WHEN v.owner_key IS NOT NULL THEN 'own' ELSE 'default' END
           AS owner_source
FROM virtual_machines v LEFT JOIN servers s USING (hypervisor_key)
