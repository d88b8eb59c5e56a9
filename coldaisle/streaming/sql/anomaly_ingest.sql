-- uses: finding_events
SELECT message_id AS event_id, observed_at, site_id, asset_id, sent.metric_name AS metric_name,
       sent.actual_value::DOUBLE AS actual_value, sent.baseline_value::DOUBLE AS baseline_value,
       sent.anomaly_score::DOUBLE AS anomaly_score, sent.severity AS severity, sent.model_name AS model_name
FROM finding_events
WHERE event_type = 'anomaly.detected' AND is_valid
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY msg_offset) = 1
