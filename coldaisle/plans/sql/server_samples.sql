SELECT server_key, observed_at, event_id, make_timestamp(epoch_us(observed_at))::DATE AS observed_date, metrics.*
FROM server_metrics
QUALIFY row_number() OVER (PARTITION BY server_key, observed_at ORDER BY msg_offset) = 1
