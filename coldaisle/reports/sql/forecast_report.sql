-- uses: forecast_ingest
SELECT event_id, generated_at, site_id, asset_id, metric_name, predicted_value, threshold_value, predicted_breach_at,
       (confidence::DECIMAL(28, 12) * 100)::DECIMAL(18, 1) AS confidence_pct, model_name,
       row_number() OVER (ORDER BY generated_at DESC, event_id) AS list_position
FROM forecast_ingest
