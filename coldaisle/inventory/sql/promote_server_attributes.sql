WITH promoted AS (
    SELECT server_key, coalesce(attributes ->> 'environment', environment) AS environment,
           coalesce(attributes ->> 'criticality', criticality) AS criticality,
           coalesce(attributes ->> 'monitoring_status', monitoring_status) AS monitoring_status,
           coalesce(attributes ->> 'business_service', business_service) AS business_service,
           coalesce(warranty_expiry, try_strptime(attributes ->> 'warranty_expiry', '%Y-%m-%d')::DATE) AS warranty_expiry,
           coalesce(end_of_support, try_strptime(attributes ->> 'end_of_support', '%Y-%m-%d')::DATE) AS end_of_support,
           CASE status WHEN 'failed' THEN 'critical' WHEN 'maintenance' THEN 'warning' ELSE health_status END
               AS health_status
    FROM servers
), differing AS (
    SELECT * FROM promoted
    EXCEPT
    SELECT server_key, environment, criticality, monitoring_status, business_service, warranty_expiry, end_of_support,
           health_status
    FROM servers
)
SELECT *, server_key IN (SELECT server_key FROM differing) AS changed FROM promoted
