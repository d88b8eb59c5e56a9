-- uses: served_applications
SELECT 'pod:' || pod_uid || ':app:' || application_key AS relationship_key, site_key, 'pod' AS source_type,
       pod_uid AS source_key, 'serves' AS relationship_type, 'application' AS target_type,
       application_key AS target_key, 'active' AS status
FROM served_applications
UNION ALL
SELECT 'app:' || application_key || ':service:' || service_key, list_min([h.site_key FOR h IN hosting IF h.is_primary]),
       'application', application_key, 'supports', 'business_service', service_key, 'active'
FROM (SELECT *, unnest(service_keys) AS service_key FROM applications)
