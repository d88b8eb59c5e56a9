-- uses: finding_events, anomaly_ingest, forecast_ingest, incident_tracking, root_cause_ingest
SELECT site AS site_id,
       (SELECT count(*) FROM anomaly_ingest x WHERE coalesce(x.site_id, '') = site) AS anomalies,
       (SELECT count(*) FROM forecast_ingest x WHERE coalesce(x.site_id, '') = site) AS forecasts,
       (SELECT count(*) FROM forecast_ingest x WHERE coalesce(x.site_id, '') = site AND at_risk) AS forecasts_at_risk,
       (SELECT count(*) FROM incident_tracking x WHERE coalesce(x.site_id, '') = site) AS incidents,
       (SELECT count(*) FROM incident_tracking x WHERE coalesce(x.site_id, '') = site AND status = 'open')
           AS open_incidents,
       (SELECT count(*) FROM root_cause_ingest x WHERE coalesce(x.site_id, '') = site) AS root_causes,
       rejected_events
FROM (
    SELECT coalesce(site_id, '') AS site, count(DISTINCT msg_offset) FILTER (NOT is_valid) AS rejected_events
    FROM finding_events
    GROUP BY 1
)
