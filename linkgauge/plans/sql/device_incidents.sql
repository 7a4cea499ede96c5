WITH alarms AS (
    SELECT device_id, interface_id, 'down' AS kind, down_from AS starts_at,
        coalesce(recovered_at, last_down_ts) AS ends_at
    FROM down_episodes
    UNION ALL
    SELECT device_id, NULL, 'reboot', slot_start, slot_start + INTERVAL 5 MINUTE
    FROM device_reboots WHERE interfaces_reset > 0
    UNION ALL
    SELECT device_id, interface_id, 'gap', gap_start, gap_end FROM poll_gaps
    UNION ALL
    SELECT device_id, interface_id, 'congestion', episode_start, episode_end FROM congestion_episodes
), dated AS (
    SELECT * FROM alarms WHERE device_id IS NOT NULL AND year(starts_at) >= 2000
), openings AS (
    SELECT DISTINCT device_id, starts_at AS incident_start FROM dated a
    WHERE NOT EXISTS (
        SELECT 1 FROM dated b
        WHERE b.device_id = a.device_id AND b.starts_at < a.starts_at AND b.ends_at >= a.starts_at
    )
)
SELECT a.device_id, incident_start, max(ends_at) AS incident_end,
    count(*) FILTER (kind = 'down') AS down_alarms,
    count(*) FILTER (kind = 'reboot') AS reboot_alarms,
    count(*) FILTER (kind = 'gap') AS gap_alarms,
    count(*) FILTER (kind = 'congestion') AS congestion_alarms,
    count(DISTINCT interface_id) AS interfaces
FROM dated a ASOF JOIN openings o ON a.device_id = o.device_id AND starts_at >= incident_start
GROUP BY ALL
