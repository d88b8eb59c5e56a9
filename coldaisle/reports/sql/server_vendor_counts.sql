-- uses: server_model_counts
SELECT DISTINCT manufacturer, vendor_count, vendor_rank FROM server_model_counts
