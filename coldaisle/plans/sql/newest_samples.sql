-- uses: server_samples
SELECT * FROM server_samples QUALIFY row_number() OVER (PARTITION BY server_key ORDER BY observed_at DESC) = 1
