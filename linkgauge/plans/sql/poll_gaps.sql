SELECT device_id, interface_id,
    time_bucket(INTERVAL 5 MINUTE, prev_ts) + INTERVAL 5 MINUTE AS gap_start,
    time_bucket(INTERVAL 5 MINUTE, poll_ts) AS gap_end,
    date_diff('minute', gap_start, gap_end) // 5 AS missed_slots
FROM counter_deltas
WHERE missed_slots > 0
