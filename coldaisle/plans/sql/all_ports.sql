SELECT device_key, port.* FROM (SELECT device_key, unnest(interfaces) AS port FROM network_devices)
