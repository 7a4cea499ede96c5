WITH loads AS (
    SELECT device_id, interface_id, rated_mbps, bucket_start, in_mbps / rated_mbps * 100 AS util_pct
    FROM stream_counter_intervals JOIN distinct_ratings USING (device_id, interface_id)
    WHERE rated_mbps > 0 AND in_mbps IS NOT NULL
)
SELECT device_id, interface_id, rated_mbps, bucket_start,
    if(util_pct > 80, 'raised', 'cleared') AS event, util_pct
FROM loads
QUALIFY (util_pct > 80) <> lag(util_pct > 80, 1, false) OVER (
    PARTITION BY device_id, interface_id, rated_mbps ORDER BY bucket_start)
