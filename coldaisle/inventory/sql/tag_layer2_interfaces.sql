-- uses: all_ports
WITH edited AS (
    SELECT device_key, interface_name, ip_addresses = [] AND coalesce(attributes ->> 'layer', '') = '' AS tagged,
           if(tagged, json_merge_patch(attributes, '{"layer":2,"ip_assignment":"not_applicable_layer_2"}')::VARCHAR,
              attributes) AS result
    FROM all_ports
)
SELECT device_key, interface_name, tagged, result ->> 'layer' AS layer, result ->> 'ip_assignment' AS ip_assignment,
       result ->> 'operational_status' AS operational_status, len(json_keys(result))::INT AS attribute_count,
       result AS attributes
FROM edited
