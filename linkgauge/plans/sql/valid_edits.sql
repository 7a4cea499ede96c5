SELECT DISTINCT change_id, changed_at, change_type, trim(device_id, ' ') AS device_id,
    trim(interface_id, ' ') AS interface_id, nullif(site, '') AS site,
    try_cast(regexp_extract(rated_mbps, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
        AS rated_mbps,
    nullif(role, '') AS role
FROM if_master_changes c
WHERE change_type IN ('upsert', 'delete') AND c.device_id <> '' AND c.interface_id <> ''
