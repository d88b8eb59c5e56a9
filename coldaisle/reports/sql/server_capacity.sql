SELECT server_key, hostname, len(cpus) AS cpu_sockets,
       coalesce(list_sum([c.physical_cores FOR c IN cpus]), 0)::BIGINT AS physical_cores,
       coalesce(list_sum([c.logical_processors FOR c IN cpus]), 0)::BIGINT AS logical_processors,
       coalesce(list_sum([m.capacity_bytes FOR m IN memory_modules]), 0)::BIGINT AS ram_bytes,
       len(gpus) AS gpu_count,
       coalesce(list_sum([g.vram_bytes FOR g IN gpus]), 0)::BIGINT AS vram_bytes,
       coalesce(list_sum([d.capacity_bytes FOR d IN disks]), 0)::BIGINT AS local_storage_bytes
FROM servers
