-- uses: fabric_edges, server_network_edges, hosting_edges, application_edges
SELECT * FROM server_network_edges
UNION ALL BY NAME SELECT * FROM fabric_edges
UNION ALL BY NAME SELECT * FROM hosting_edges
UNION ALL BY NAME SELECT * FROM application_edges
