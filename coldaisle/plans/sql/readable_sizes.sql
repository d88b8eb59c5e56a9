-- Every byte count that a report displays, with its label.
WITH sizes(bytes) AS (
    SELECT unnest([memory_bytes, provisioned_storage_bytes]) FROM virtual_machines
    UNION SELECT coalesce(list_sum([m.capacity_bytes FOR m IN memory_modules]), 0) FROM servers
    UNION SELECT coalesce(list_sum([d.capacity_bytes FOR d IN disks]), 0) FROM servers
), amounts AS (
    SELECT bytes, unit, power, (2 * bytes + (1::HUGEINT << 10 * power)) // (2::HUGEINT << 10 * power) AS amount
    FROM (SELECT bytes, unnest(['bytes', 'kB', 'MB', 'GB', 'TB', 'PB']) AS unit, unnest(range(6)) AS power FROM sizes)
)
SELECT bytes, arg_min(amount || ' ' || unit, power) AS label FROM amounts WHERE amount < 10240 GROUP BY bytes
