-- uses: first_events
WITH readings AS (
    SELECT asset_id AS device_key, payload ->> 'interface' AS interface_name, payload ->> 'oper_status' AS status,
           observed_at, msg_offset
    FROM first_events
    WHERE topic = 'network.metrics'
), compared AS (
    SELECT *, lag(status) OVER (PARTITION BY device_key, interface_name ORDER BY observed_at, msg_offset) AS previous
    FROM readings
    WHERE device_key IS NOT NULL AND interface_name IS NOT NULL AND status IN ('up', 'down')
)
SELECT device_key, interface_name, count(*) AS readings, count(*) FILTER (status = 'down') AS down_readings,
       count(*) FILTER (status <> previous) AS flaps, max(observed_at) FILTER (status <> previous) AS last_flap_at,
       last(status ORDER BY observed_at, msg_offset) AS current_status
FROM compared
GROUP BY device_key, interface_name
