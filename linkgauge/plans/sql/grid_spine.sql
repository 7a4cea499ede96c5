WITH days AS (
    SELECT list(DISTINCT poll_ts::DATE) AS all_days FROM silver_poll WHERE poll_ts IS NOT NULL
), interface_days AS (
    SELECT *, unnest((SELECT all_days FROM days)) AS day
    FROM (SELECT DISTINCT device_id, interface_id FROM dim_interface)
    WHERE device_id IS NOT NULL AND interface_id IS NOT NULL
), cells AS (
    SELECT device_id, interface_id, day + to_minutes(5 * slot) AS slot_start, slot::INT AS slot
    FROM (SELECT *, unnest(range(288)) AS slot FROM interface_days)
), counts AS (
    SELECT device_id, interface_id, time_bucket(INTERVAL 5 MINUTE, poll_ts) AS slot_start,
        count(*) AS n
    FROM silver_poll GROUP BY ALL
)
SELECT cells.*, coalesce(n, 0) AS polls
FROM cells LEFT JOIN counts USING (device_id, interface_id, slot_start)
