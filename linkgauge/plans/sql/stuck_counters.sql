WITH stuck AS (
    SELECT *, place - row_number() OVER (PARTITION BY device_id, interface_id ORDER BY place) AS run
    FROM poll_pairs
    WHERE status_before = 'up' AND admin_status = 'up' AND raw_in = 0 AND raw_out = 0
)
SELECT device_id, interface_id, min(bucket_start) AS stuck_from, max(poll_ts) AS stuck_until,
    count(*) AS intervals
FROM stuck
GROUP BY device_id, interface_id, run
HAVING stuck_until >= stuck_from + INTERVAL 1 HOUR
