WITH deliveries AS (
    SELECT DISTINCT msg_offset, topic, coalesce(nullif(asset_id, ''), message_id) AS key, received_at FROM topic_events
), checksums AS (
    -- CRC-32 of the key's bytes, one bit at a time, lowest bit first.
    SELECT key, encode(nullif(key, ''))::BIT AS bits,
           xor(4294967295, list_reduce(
               [4294967295] || [get_bit(bits, xor(n, 7)::INT) FOR n IN range(coalesce(bit_length(bits), 0))],
               lambda crc, bit: xor(crc >> 1, 3988292384 * (xor(crc, bit) & 1)))) AS checksum
    FROM (SELECT DISTINCT key FROM deliveries)
), records AS (
    SELECT topic, checksum % 3 AS partition_id, received_at,
           row_number() OVER (PARTITION BY topic, checksum % 3 ORDER BY msg_offset) - 1 AS place
    FROM deliveries JOIN checksums USING (key)
), subscriptions AS (
    SELECT consumer_group, topic, unnest([0, 1, 2]) AS partition_id
    FROM (VALUES ('inventory', 'inventory.events'), ('server_metrics', 'server.metrics'),
                 ('findings', 'anomalies.events'), ('findings', 'ai.findings'), ('findings', 'rca.events'),
                 ('infrastructure', 'server.metrics'), ('infrastructure', 'vm.metrics')) AS pairs(consumer_group, topic)
), positions AS (
    SELECT consumer_group, topic, partition_id,
           if(consumer_group = 'infrastructure',
              coalesce(min(place) FILTER (received_at >= TIMESTAMPTZ '2025-03-01 00:00:00Z'), count(place)), 0) AS start_offset,
           coalesce(min(place) FILTER (received_at >= TIMESTAMPTZ '2025-03-31 00:00:00Z'), count(place)) AS committed_offset,
           count(place) AS end_offset
    FROM subscriptions LEFT JOIN records USING (topic, partition_id)
    GROUP BY consumer_group, topic, partition_id
)
SELECT positions.*,
       count(*) FILTER (place >= start_offset AND place < committed_offset) AS consumed,
       count(*) FILTER (place >= committed_offset) AS lag,
       min(received_at) FILTER (place >= committed_offset) AS oldest_waiting_at
FROM positions LEFT JOIN records USING (topic, partition_id)
GROUP BY ALL
