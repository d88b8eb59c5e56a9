-- uses: first_events
WITH signals AS (
    SELECT message_id, msg_offset, site_id, asset_id, observed_at
    FROM first_events
    WHERE site_id IS NOT NULL
      AND (event_type IN ('anomaly.detected', 'alert.opened')
           OR (topic = 'network.metrics' AND (payload ->> 'oper_status') = 'down')
           OR (topic LIKE 'logs.%' AND upper(payload ->> 'severity') = 'ERROR'))
), starts AS (
    SELECT site_id, observed_at AS started_at
    FROM (SELECT DISTINCT site_id, observed_at FROM signals)
    QUALIFY coalesce(observed_at > lag(observed_at) OVER (PARTITION BY site_id ORDER BY observed_at) + INTERVAL 15 MINUTE, true)
), chained AS (
    SELECT s.*, started_at FROM signals s ASOF JOIN starts t ON t.site_id = s.site_id AND s.observed_at >= t.started_at
), chains AS (
    SELECT site_id, started_at, arg_min(message_id, msg_offset) AS survivor, max(observed_at) AS last_signal_at,
           count(*) AS signal_count, count(DISTINCT asset_id) AS asset_count
    FROM chained
    GROUP BY site_id, started_at
)
SELECT message_id AS incident_id, s.site_id, if(own.survivor IS NULL, 'merged', 'current') AS state,
       nullif(chains.survivor, message_id) AS merged_into,
       own.started_at, own.last_signal_at, own.signal_count, own.asset_count
FROM chained s JOIN chains USING (site_id, started_at) LEFT JOIN chains own ON own.survivor = message_id
WHERE NOT EXISTS (
    FROM signals earlier
    WHERE earlier.site_id = s.site_id AND earlier.msg_offset < s.msg_offset
      AND earlier.observed_at BETWEEN s.observed_at - INTERVAL 15 MINUTE AND s.observed_at + INTERVAL 15 MINUTE)
