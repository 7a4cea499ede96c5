SELECT window_id, w.device_id, w.interface_id, starts_at, ends_at,
    CASE
        WHEN w.device_id IS NULL OR starts_at IS NULL OR ends_at <= starts_at THEN 'void'
        WHEN count(poll_ts) > 0 THEN 'used'
        ELSE 'unused'
    END AS status,
    count(poll_ts) AS down_polls, max(poll_ts) AS last_down_ts
FROM outage_windows w
LEFT JOIN (SELECT * FROM silver_poll WHERE admin_status = 'down') p
    ON trim(w.device_id, ' ') = p.device_id
    AND (w.interface_id IS NULL OR trim(w.interface_id, ' ') = p.interface_id)
    AND starts_at <= poll_ts AND (ends_at IS NULL OR poll_ts < ends_at)
GROUP BY window_id, w.device_id, w.interface_id, starts_at, ends_at
