-- uses: finding_events
SELECT message_id AS event_id, observed_at AS generated_at, site_id, asset_id, sent.metric_name AS metric_name,
       sent.horizon_hours::INT AS horizon_hours, sent.predicted_value::DOUBLE AS predicted_value,
       sent.threshold_value::DOUBLE AS threshold_value, sent.predicted_breach_at::TIMESTAMPTZ AS predicted_breach_at,
       sent.confidence::DOUBLE AS confidence, sent.model_name AS model_name,
       coalesce(predicted_value >= threshold_value, false) AS at_risk
FROM finding_events
WHERE event_type = 'forecast.prediction' AND is_valid
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY msg_offset) = 1
