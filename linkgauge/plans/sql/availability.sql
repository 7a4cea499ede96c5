WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM outage_windows w
        WHERE trim(w.device_id, ' ') = p.device_id
            AND (w.interface_id IS NULL OR trim(w.interface_id, ' ') = p.interface_id)
            AND starts_at <= p.poll_ts AND (ends_at IS NULL OR p.poll_ts < ends_at)
    ) AS planned
    FROM silver_poll p
    WHERE poll_ts IS NOT NULL AND admin_status IN ('up', 'down')
)
SELECT device_id, interface_id, poll_ts::DATE AS day,
    count(*) FILTER (admin_status = 'up') AS up_polls,
    count(*) FILTER (admin_status = 'down' AND planned) AS planned_down,
    count(*) FILTER (admin_status = 'down' AND NOT planned) AS unplanned_down,
    100 * up_polls / nullif(up_polls + unplanned_down, 0) AS availability_pct
FROM marked
GROUP BY device_id, interface_id, day
