-- Every status that a report displays as a heading, with that heading.
SELECT status AS raw_status,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN regexp_split_to_array(status, '[_ ]')], ' ') AS caption
FROM (
    SELECT unnest([health_status, monitoring_status]) AS status FROM servers
    UNION SELECT unnest([health_status, backup_status]) FROM virtual_machines
)
