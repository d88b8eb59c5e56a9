SELECT alert_key,
       row_number() OVER (ORDER BY severity <> 'critical', severity <> 'warning', opened_at DESC, alert_key)
           AS list_position,
       entity_type, entity_key, severity, status, title, metric_name, metric_value, opened_at
FROM alerts
WHERE status <> 'resolved'
