-- uses: racked_servers
SELECT server_key, redundancy_role, site_key, n AS server_number,
       site_key || if((n % 2 = 1) = (redundancy_role = 'primary'), '-access-01', '-access-02') AS switch_key,
       if(redundancy_role = 'primary', 'Ethernet1/1/', 'Ethernet1/2/') || ceil(n / 2)::BIGINT AS switch_interface,
       CASE status WHEN 'failed' THEN 'down' WHEN 'maintenance' THEN 'maintenance' ELSE 'up' END AS status
FROM (
    SELECT *, row_number() OVER (PARTITION BY site_key ORDER BY server_key) AS n,
           unnest(['primary', 'secondary']) AS redundancy_role
    FROM racked_servers
)
