SELECT poll_id, count(*) AS copies, count(DISTINCT _row_hash) AS versions,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    first(_row_hash ORDER BY received_at, _row_hash) AS kept_hash
FROM hashed_polls
GROUP BY poll_id
HAVING versions > 1
