WITH runs AS (
    SELECT *, lead(poll_ts) OVER w AS next_ts, row_number() OVER w AS place,
        count(*) FILTER (admin_status IS DISTINCT FROM 'down') OVER w AS run
    FROM silver_poll
    WHERE poll_ts IS NOT NULL
    WINDOW w AS (PARTITION BY device_id, interface_id ORDER BY poll_ts, poll_id NULLS FIRST)
)
SELECT first(poll_id ORDER BY place) AS first_poll_id, device_id, interface_id,
    min(poll_ts) AS down_from, max(poll_ts) AS last_down_ts,
    last(next_ts ORDER BY place) AS recovered_at, count(*) AS polls
FROM runs
WHERE admin_status = 'down'
GROUP BY device_id, interface_id, run
