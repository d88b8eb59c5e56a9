"""Explicit schemas for the estate's tables. Schema inference is never used."""

DOUBLE_MEASURES = (
    "cpu_utilization_percent",
    "memory_utilization_percent",
    "disk_utilization_percent",
    "disk_read_iops",
    "disk_write_iops",
    "disk_latency_ms",
    "load_1m",
    "bandwidth_utilization_percent",
    "network_latency_ms",
    "packet_loss_percent",
    "temperature_celsius",
    "humidity_percent",
    "airflow_cfm",
    "pue",
    "power_consumption_watts",
    "uptime_percent",
    "error_rate_per_minute",
)
COUNTER_MEASURES = (
    "memory_used_bytes",
    "disk_used_bytes",
    "storage_free_bytes",
    "network_receive_bps",
    "network_transmit_bps",
    "uptime_seconds",
)

# The 24 fields of a server sample, with their SQL types.
SERVER_MEASURES = {
    **dict.fromkeys(DOUBLE_MEASURES, "double"),
    **dict.fromkeys(COUNTER_MEASURES, "bigint"),
    "available": "boolean",
}

SCHEMAS = {
    "sites": """
        site_key string, name string, site_type string, status string, city string, country string,
        latitude decimal(9,6), longitude decimal(9,6), owner_key string, region string, environment string,
        health_status string, facility_power_capacity_kw decimal(12,2), facility_power_used_kw decimal(12,2),
        cooling_capacity_kw decimal(12,2), pue decimal(4,2), monitoring_coverage_pct decimal(5,2),
        attributes string,
        racks array<struct<
            rack_id string, room_key string, row_key string, rack_key string, name string, rack_units int,
            used_rack_units int, max_power_watts int, current_power_watts int, status string,
            health_status string>>,
        vlans array<struct<vlan_key string, vlan_id int, vrf_name string, cidr string, status string>>
    """,
    "servers": """
        server_key string, hostname string, rack_id string, server_type string, manufacturer string,
        model string, serial_number string, operating_system string, status string, health_status string,
        environment string, criticality string, monitoring_status string, owner_key string,
        business_service string, warranty_expiry date, end_of_support date, last_seen_at timestamp,
        attributes string, hypervisor_key string, hypervisor_type string,
        cpus array<struct<socket_index int, model string, physical_cores int, logical_processors int>>,
        memory_modules array<struct<slot string, capacity_bytes bigint, ecc boolean>>,
        gpus array<struct<device_index int, model string, pci_address string, vram_bytes bigint>>,
        disks array<struct<device_name string, media_type string, capacity_bytes bigint>>,
        nics array<struct<
            interface_name string, mac_address string, ip_addresses array<string>, speed_bps bigint,
            switch_key string, switch_interface string, vlan_key string, status string,
            redundancy_role string>>
    """,
    "virtual_machines": """
        vm_key string, name string, hostname string, hypervisor_key string, vcpu_count int,
        memory_bytes bigint, provisioned_storage_bytes bigint, ip_addresses array<string>, status string,
        health_status string, monitoring_status string, owner_key string, cpu_utilization_pct decimal(5,2),
        memory_utilization_pct decimal(5,2), storage_utilization_pct decimal(5,2), uptime_pct decimal(6,3),
        backup_status string, last_seen_at timestamp
    """,
    "network_devices": """
        device_key string, hostname string, rack_id string, device_type string, role string,
        manufacturer string, serial_number string, management_address string, status string,
        attributes string,
        interfaces array<struct<
            interface_name string, mac_address string, ip_addresses array<string>, speed_bps bigint,
            administrative_status string, attributes string>>,
        links array<struct<
            link_key string, target_device_key string, link_type string, scope string, provider string,
            bandwidth_bps bigint, utilization_pct decimal(5,2), latency_ms decimal(8,2), status string>>
    """,
    "applications": """
        application_key string, name string, environment string, criticality string, status string,
        owner_key string, home_site_key string, application_index int,
        hosting array<struct<site_key string, is_primary boolean>>,
        components array<struct<component_key string, component_type string, runtime string, status string>>,
        service_keys array<string>
    """,
    "k8s_clusters": """
        cluster_key string, name string, site_key string, status string, namespaces array<string>,
        nodes array<struct<node_uid string, name string, server_key string, vm_key string, status string>>,
        workloads array<struct<
            workload_uid string, namespace string, name string, workload_type string, desired_replicas int,
            labels map<string,string>>>,
        pods array<struct<
            pod_uid string, namespace string, name string, node_uid string, workload_uid string, phase string,
            labels map<string,string>, containers array<struct<name string, image string, status string>>>>
    """,
    "alerts": """
        alert_key string, entity_type string, entity_key string, severity string, status string, title string,
        description string, metric_name string, metric_value double, threshold_value double,
        opened_at timestamp, acknowledged_at timestamp, resolved_at timestamp
    """,
    "owner_directory": "owner_key string, owner_name string, owner_type string, contact_email string",
    "business_services": """
        service_key string, service_name string, criticality string, service_tier string, status string,
        owner_key string, description string
    """,
    "rack_details": """
        rack_id string, room_name string, row_name string, temperature_c decimal(5,2), humidity_pct decimal(5,2)
    """,
    "device_details": """
        device_key string, model string,
        link_details array<struct<
            link_key string, source_interface string, target_interface string, circuit_id string,
            packet_loss_pct decimal(6,3)>>
    """,
    "server_metrics": f"""
        msg_offset bigint, event_id string, server_key string, source string, observed_at timestamp,
        is_simulated boolean,
        metrics struct<{", ".join(f"{name} {data_type}" for name, data_type in SERVER_MEASURES.items())}>
    """,
    "topic_events": """
        msg_offset bigint, message_id string, topic string, source_type string, source_system string,
        event_type string, asset_id string, site_id string, observed_at timestamp, received_at timestamp,
        is_simulated boolean, labels string, payload string
    """,
    "gateway_requests": "request_id bigint, received_at timestamp, source_type string, body string",
    "landing_files": "file_id bigint, arrived_at timestamp, folder string, file_name string, content binary",
    "inventory_messages": """
        msg_offset bigint, message_id string, file_run_id string, file_name string, entity_type string,
        row_number int, received_at timestamp, data map<string,string>
    """,
}
