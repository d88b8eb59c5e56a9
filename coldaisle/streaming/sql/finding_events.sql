-- Each delivery on a finding topic, with its fields after defaults and whether it is a valid finding.
WITH kinds(event_type, defaults, required, numbers, lists, instants) AS (VALUES
    ('anomaly.detected', MAP {'severity': 'warning', 'model_name': 'IsolationForest-demo'}, ['metric_name'],
     ['actual_value', 'baseline_value', 'anomaly_score'], [], []),
    ('forecast.prediction', MAP {'horizon_hours': '24', 'model_name': 'linear-trend-demo'}, ['metric_name'],
     ['horizon_hours', 'predicted_value', 'threshold_value', 'confidence'], [], ['predicted_breach_at']),
    ('incident.correlated',
     MAP {'severity': 'critical', 'status': 'open', 'correlated_event_count': '1', 'impacted_services': '[]',
          'summary': 'Correlated incident'},
     ['incident_key'], ['correlated_event_count', 'correlation_confidence'], ['impacted_services'], []),
    ('rca.completed', MAP {'evidence': '[]'}, ['incident_key', 'probable_cause'], ['confidence'], ['evidence'], [])
)
SELECT msg_offset, message_id, event_type, observed_at, site_id, asset_id, sent,
       required IS NOT NULL
       AND [f FOR f IN required || map_keys(defaults) IF sent[f] IS NULL] = []
       AND [f FOR f IN numbers IF sent[f] IS NOT NULL AND try_cast(sent[f] AS DOUBLE) IS NULL] = []
       AND [f FOR f IN instants IF sent[f] IS NOT NULL AND try_cast(sent[f] AS TIMESTAMPTZ) IS NULL] = []
       AND [f FOR f IN lists IF json_type(payload, f) <> 'ARRAY'] = [] AS is_valid
FROM (
    SELECT *, map_concat(defaults, from_json(payload, '"MAP(VARCHAR, VARCHAR)"')) AS sent
    FROM topic_events LEFT JOIN kinds USING (event_type)
    WHERE topic IN ('anomalies.events', 'ai.findings', 'rca.events')
)
