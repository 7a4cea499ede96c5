-- Inventory rows with empty text as null, and their row hashes.
SELECT *, sha256(concat_ws('||',
    coalesce(device_id, '<null>'), coalesce(interface_id, '<null>'), coalesce(site, '<null>'),
    coalesce(rated_mbps, '<null>'), coalesce(role, '<null>'))) AS _row_hash
FROM (SELECT nullif(COLUMNS(*), '') FROM if_master)
