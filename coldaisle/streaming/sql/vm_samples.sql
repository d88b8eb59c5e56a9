WITH parsed AS (
    SELECT message_id AS event_id, observed_at, asset_id AS vm_key, source_system AS source,
           try_cast(sent.cpu_utilization_percent AS DOUBLE) AS cpu_utilization_percent,
           try_cast(sent.memory_utilization_percent AS DOUBLE) AS memory_utilization_percent,
           try_cast(sent.storage_utilization_percent AS DOUBLE) AS storage_utilization_percent,
           try_cast(sent.uptime_percent AS DOUBLE) AS uptime_percent,
           MAP {'true': true, 'false': false}[lower(sent.available)] AS available, msg_offset
    FROM (
        SELECT *, map_concat(
            MAP {'uptime_percent': '99.99', 'available': 'true'}, from_json(payload, '"MAP(VARCHAR, VARCHAR)"')) AS sent
        FROM topic_events
        WHERE topic = 'vm.metrics' AND asset_id IN (SELECT vm_key FROM virtual_machines)
    )
)
SELECT * FROM parsed
WHERE abs(COLUMNS('_percent$')) < 999.995 AND available IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY observed_at, event_id ORDER BY msg_offset) = 1
