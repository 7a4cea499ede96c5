SELECT *, NULL::BIGINT AS last_change_id
FROM dim_interface ANTI JOIN valid_edits USING (device_id, interface_id)
UNION ALL
SELECT device_id, interface_id, site, rated_mbps, role, change_id
FROM valid_edits
QUALIFY change_type = 'upsert' AND row_number() OVER (
    PARTITION BY device_id, interface_id ORDER BY changed_at DESC, change_id DESC) = 1
