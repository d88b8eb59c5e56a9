-- uses: placed_alerts
SELECT * FROM placed_alerts WHERE status <> 'resolved'
