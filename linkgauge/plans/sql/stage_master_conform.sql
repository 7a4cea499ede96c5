SELECT upload_id, record_no, f[1] AS device_id, f[2] AS interface_id, f[3] AS site,
    try_cast(regexp_extract(f[4], '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
        AS rated_mbps,
    f[5] AS role,
    len(f) = 5 AND (f[4] IS NULL OR rated_mbps IS NOT NULL) AS is_valid
FROM uploaded_fields
WHERE layout = 'master'
