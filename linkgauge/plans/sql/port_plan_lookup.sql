SELECT device_id, interface_id, rated_mbps, role,
    if(contains(interface_id, '/'),
        nullif(try_cast(regexp_extract(string_split(interface_id, '/')[-1], '^[0-9]+') AS INT), 0),
        NULL) AS port_no,
    [10, 10, 50, 100][(port_no - 1) % 4 + 1] AS planned_mbps,
    ['access', 'access', 'edge', 'core'][(port_no - 1) % 4 + 1] AS planned_role,
    if(port_no IS NULL, NULL, coalesce(rated_mbps = planned_mbps AND role = planned_role, false))
        AS follows_plan
FROM dim_interface
