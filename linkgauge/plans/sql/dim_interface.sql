SELECT trim(device_id, ' ') AS device_id, trim(interface_id, ' ') AS interface_id, site,
    try_cast(regexp_extract(rated_mbps, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
        AS rated_mbps,
    role
FROM hashed_master
