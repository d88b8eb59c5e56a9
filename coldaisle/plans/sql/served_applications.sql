-- uses: all_pods
SELECT p.pod_uid, p.phase, p.site_key, a.application_key, a.service_keys
FROM all_pods p JOIN applications a ON a.home_site_key = p.site_key AND a.application_index = p.label_index
