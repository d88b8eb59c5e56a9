-- uses: anomaly_ingest
SELECT event_id, observed_at, site_id, asset_id, metric_name, actual_value, baseline_value,
       actual_value - baseline_value AS deviation, severity,
       row_number() OVER (ORDER BY observed_at DESC, event_id) AS list_position
FROM anomaly_ingest
