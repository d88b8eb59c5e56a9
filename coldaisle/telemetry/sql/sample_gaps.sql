WITH grid AS (
    SELECT *, TIMESTAMPTZ '2025-03-28 00:00:00+00' + to_minutes(5 * slot) AS slot_start
    FROM (SELECT server_key, unnest(range(1152)) AS slot FROM servers WHERE status = 'active')
), empty AS (
    SELECT *, slot - row_number() OVER (PARTITION BY server_key ORDER BY slot) AS gap
    FROM grid g
    ANTI JOIN server_metrics m
        ON m.server_key = g.server_key AND epoch_us(observed_at) // 300000000 = epoch_us(slot_start) // 300000000
)
SELECT server_key, min(slot_start) AS gap_start, max(slot_start) + INTERVAL 5 MINUTE AS gap_end,
       count(*)::INT AS empty_slots
FROM empty
GROUP BY server_key, gap
