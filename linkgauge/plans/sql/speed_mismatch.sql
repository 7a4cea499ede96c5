SELECT device_id, interface_id, rated_mbps, if_speed_mbps, count(*) AS polls,
    min(poll_ts) AS first_ts, max(poll_ts) AS last_ts
FROM silver_poll JOIN distinct_ratings USING (device_id, interface_id)
WHERE if_speed_mbps > 0 AND (rated_mbps IS NULL OR rated_mbps <> if_speed_mbps)
GROUP BY ALL
