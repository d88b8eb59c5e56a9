SELECT device_key AS source_device_key, unnest(links, max_depth := 2) FROM network_devices
