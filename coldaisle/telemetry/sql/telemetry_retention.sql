-- uses: server_samples
SELECT observed_date, count(*) AS samples_before, count(DISTINCT server_key) AS servers_before,
       observed_date <= DATE '2025-03-01' AS expired, if(expired, 0, count(*)) AS samples_after
FROM server_samples
GROUP BY observed_date
