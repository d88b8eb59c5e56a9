-- uses: all_pods
SELECT phase, count(*) AS pod_count, phase NOT IN ('Running', 'Succeeded') AS is_unhealthy
FROM all_pods
GROUP BY phase
