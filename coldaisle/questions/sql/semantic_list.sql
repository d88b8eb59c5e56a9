-- uses: racked_servers, server_capacity
WITH matching AS (
    SELECT DISTINCT site_key, manufacturer, model, environment
    FROM racked_servers JOIN server_capacity USING (server_key)
    WHERE status IN ('active', 'maintenance') AND health_status <> 'critical'
      AND operating_system ILIKE '%FERN%' AND ram_bytes >= 68719476736
)
SELECT (row_number() OVER (ORDER BY manufacturer DESC NULLS FIRST, site_key, model, environment))::INT AS list_position,
       *, count(*) OVER () >= 50 AS may_be_truncated
FROM matching
QUALIFY list_position <= 50
