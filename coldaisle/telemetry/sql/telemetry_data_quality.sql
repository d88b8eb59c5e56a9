WITH flat AS MATERIALIZED (SELECT * EXCLUDE (metrics), metrics.* FROM server_metrics),
complete AS MATERIALIZED (SELECT * FROM flat WHERE COLUMNS(*) IS NOT NULL),
valid AS MATERIALIZED (
    SELECT * FROM complete
    WHERE COLUMNS('_percent$') BETWEEN 0 AND 100 AND COLUMNS('_(iops|ms|1m|cfm|watts|minute|bytes|bps|seconds)$') >= 0 AND pue >= 1
), classed AS MATERIALIZED (
    SELECT *, make_timestamp(epoch_us(observed_at))::DATE AS observed_date, CASE
        WHEN row_number() OVER (PARTITION BY msg_offset) > 1 THEN 'redelivered'
        WHEN msg_offset > min(msg_offset) OVER (PARTITION BY event_id) THEN 'resent'
        WHEN server_key NOT IN (SELECT server_key FROM servers) THEN 'unknown_server'
        WHEN msg_offset NOT IN (SELECT msg_offset FROM complete) THEN 'incomplete'
        WHEN msg_offset NOT IN (SELECT msg_offset FROM valid) THEN 'out_of_range'
        WHEN msg_offset NOT IN (SELECT min(msg_offset) FROM valid GROUP BY server_key, observed_at) THEN 'superseded'
        ELSE 'stored' END AS fate
    FROM flat
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY server_key ORDER BY observed_at) AS nth,
           max(observed_at) OVER (PARTITION BY server_key ORDER BY msg_offset) AS newest
    FROM classed WHERE fate = 'stored'
), runs AS (
    SELECT *, nth - row_number() OVER (PARTITION BY server_key, sensor, reading ORDER BY nth) AS run
    FROM kept UNPIVOT (reading FOR sensor IN (cpu_utilization_percent, memory_utilization_percent, temperature_celsius))
), frozen AS (SELECT msg_offset FROM runs QUALIFY count(*) OVER (PARTITION BY server_key, sensor, reading, run) >= 12)
SELECT source, observed_date, count(*) AS rows_received,
       count(*) FILTER (fate = 'redelivered') AS redelivered, count(*) FILTER (fate = 'resent') AS resent,
       count(*) FILTER (fate = 'unknown_server') AS unknown_server, count(*) FILTER (fate = 'incomplete') AS incomplete,
       count(*) FILTER (fate = 'out_of_range') AS out_of_range, count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'stored') AS stored,
       count(*) FILTER (fate = 'stored' AND msg_offset IN (
           SELECT msg_offset FROM kept WHERE observed_at < newest - INTERVAL 1 HOUR)) AS late,
       count(*) FILTER (fate = 'stored' AND msg_offset IN (SELECT msg_offset FROM frozen)) AS stuck
FROM classed
GROUP BY source, observed_date
