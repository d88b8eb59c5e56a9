WITH models AS (
    SELECT coalesce(nullif(trim(manufacturer, ' '), ''), 'Unknown') AS manufacturer,
           coalesce(nullif(trim(model, ' '), ''), 'Unknown') AS model, count(*) AS server_count
    FROM servers
    GROUP BY 1, 2
), vendors AS (
    SELECT *, (sum(server_count) OVER (PARTITION BY manufacturer))::BIGINT AS vendor_count FROM models
)
SELECT *, (dense_rank() OVER (ORDER BY vendor_count DESC, manufacturer))::INT AS vendor_rank FROM vendors
