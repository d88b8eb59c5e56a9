-- uses: hosted_applications, served_applications
SELECT service_key,
       arg_max(criticality, list_position(['low', 'medium', 'high', 'critical'], criticality)) AS criticality,
       count(*) AS applications, count(*) FILTER (status <> 'active') AS inactive_applications,
       (SELECT count(DISTINCT site_key) FROM hosted_applications h WHERE service_key IN h.service_keys) AS hosting_sites,
       (SELECT count(DISTINCT pod_uid) FROM served_applications s WHERE service_key IN s.service_keys) AS pods,
       (SELECT count(DISTINCT pod_uid) FROM served_applications s
        WHERE service_key IN s.service_keys AND phase NOT IN ('Running', 'Succeeded')) AS unhealthy_pods
FROM (SELECT criticality, status, unnest(service_keys) AS service_key FROM applications)
GROUP BY service_key
