WITH parsed AS (
    SELECT msg_offset, asset_id AS server_key, observed_at, message_id AS event_id, source_system AS source,
           try_cast(sent.cpu_utilization_percent AS DOUBLE) AS cpu_utilization_percent,
           try_cast(sent.memory_utilization_percent AS DOUBLE) AS memory_utilization_percent,
           try_cast(sent.disk_utilization_percent AS DOUBLE) AS disk_utilization_percent,
           try_cast(sent.temperature_celsius AS DOUBLE) AS temperature_celsius,
           try_cast(sent.network_latency_ms AS DOUBLE) AS network_latency_ms,
           try_cast(sent.packet_loss_percent AS DOUBLE) AS packet_loss_percent,
           try_cast(sent.bandwidth_utilization_percent AS DOUBLE) AS bandwidth_utilization_percent,
           MAP {'true': true, 'false': false}[lower(sent.available)] AS available
    FROM (
        SELECT *, map_concat(
            MAP {'network_latency_ms': '0', 'packet_loss_percent': '0', 'bandwidth_utilization_percent': '0',
                 'available': 'true'},
            from_json(payload, '"MAP(VARCHAR, VARCHAR)"')) AS sent
        FROM topic_events
        WHERE topic = 'server.metrics' AND asset_id IN (SELECT server_key FROM servers)
    )
), first_per_message AS (
    SELECT * FROM parsed
    WHERE COLUMNS(*) IS NOT NULL AND COLUMNS('_percent$') BETWEEN 0 AND 100 AND network_latency_ms >= 0
    QUALIFY row_number() OVER (PARTITION BY observed_at, event_id ORDER BY msg_offset) = 1
)
SELECT * EXCLUDE (msg_offset), 1::DOUBLE AS pue, 100::DOUBLE AS uptime_percent, 0::DOUBLE AS power_consumption_watts
FROM first_per_message
QUALIFY row_number() OVER (PARTITION BY observed_at, server_key ORDER BY msg_offset) = 1
