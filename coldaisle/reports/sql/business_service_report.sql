-- uses: first_events
WITH parsed AS (
    SELECT asset_id, try_cast(payload ->> 'requests_per_minute' AS DOUBLE) AS weight,
           try_cast(payload ->> 'availability_percent' AS DOUBLE) AS availability,
           try_cast(payload ->> 'latency_ms' AS DOUBLE) AS latency,
           try_cast(payload ->> 'error_rate_percent' AS DOUBLE) AS error_rate
    FROM first_events WHERE topic = 'application.metrics'
), measured AS (
    SELECT parsed.*, unnest(service_keys) AS service_key
    FROM parsed JOIN applications ON application_key = asset_id
    WHERE weight >= 0 AND latency >= 0 AND availability BETWEEN 0 AND 100 AND error_rate BETWEEN 0 AND 100
)
SELECT service_key,
       row_number() OVER (ORDER BY criticality <> 'critical', criticality <> 'high', service_name, service_key) AS list_position,
       service_name, criticality, service_tier, status, owner_name, description,
       count(asset_id) AS readings, count(DISTINCT asset_id) AS reporting_applications,
       sum(weight * availability) / nullif(sum(weight), 0) AS availability_percent,
       sum(weight * latency) / nullif(sum(weight), 0) AS latency_ms,
       sum(weight * error_rate) / nullif(sum(weight), 0) AS error_rate_percent
FROM business_services LEFT JOIN owner_directory USING (owner_key) LEFT JOIN measured USING (service_key)
GROUP BY service_key, service_name, criticality, service_tier, status, owner_name, description
