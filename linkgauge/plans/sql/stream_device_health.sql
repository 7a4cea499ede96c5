SELECT device_id, date_trunc('hour', poll_ts) AS hour_start, count(*) AS polls,
    count(*) FILTER (admin_status = 'down') AS down_polls,
    count(*) FILTER (in_octets IS NULL OR out_octets IS NULL) AS unreadable_polls,
    min(sys_uptime_s) AS min_uptime_s
FROM typed_polls
WHERE poll_ts IS NOT NULL
GROUP BY ALL
