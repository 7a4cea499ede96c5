WITH versions AS (
    SELECT *, NULL::TIMESTAMP AS valid_from, NULL::BIGINT AS change_id FROM dim_interface
    UNION ALL
    SELECT device_id, interface_id, site, rated_mbps, role, changed_at, change_id
    FROM valid_edits
    QUALIFY change_type = 'upsert'
        AND change_id = max(change_id) OVER (PARTITION BY device_id, interface_id, changed_at)
)
SELECT * EXCLUDE (change_id), (
    SELECT min(changed_at) FROM valid_edits e
    WHERE e.device_id = v.device_id AND e.interface_id = v.interface_id
        AND (valid_from IS NULL OR changed_at > valid_from)
) AS valid_to, change_id
FROM versions v
