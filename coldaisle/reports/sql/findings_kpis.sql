-- uses: anomaly_ingest, forecast_ingest, incident_tracking, root_cause_ingest
SELECT (SELECT count(*) FROM anomaly_ingest) AS anomalies,
       (SELECT count(*) FROM forecast_ingest WHERE at_risk) AS forecasts_at_risk,
       (SELECT count(*) FROM incident_tracking WHERE status = 'open') AS open_incidents,
       (SELECT count(*) FROM root_cause_ingest) AS root_causes
