WITH polls AS (
    SELECT *, to_seconds(sys_uptime_s) AS uptime
    FROM winning_copies
    WHERE device_id IS NOT NULL AND sys_uptime_s BETWEEN 0 AND 4294967296
), boots AS (
    SELECT DISTINCT device_id, date_trunc('second', poll_ts) - uptime AS booted_at
    FROM polls WHERE poll_ts >= '2000-01-01'
)
SELECT poll_id, p.device_id, interface_id, poll_ts, sys_uptime_s, booted_at,
    booted_at + uptime AS repaired_ts
FROM (SELECT * FROM polls WHERE poll_ts IS NULL OR poll_ts < '2000-01-01') p
ASOF LEFT JOIN boots b ON p.device_id = b.device_id AND received_at - uptime >= booted_at
