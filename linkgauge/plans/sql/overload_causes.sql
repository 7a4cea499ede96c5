SELECT poll_id, device_id, interface_id, rated_mbps, bucket_start, elapsed_s,
    in_mbps / nullif(rated_mbps, 0) * 100 AS util_pct,
    CASE
        WHEN raw_in < 0 AND sys_uptime_s < elapsed_s THEN 'restart'
        WHEN real_mbps <= rated_mbps THEN 'missed_polls'
        WHEN real_mbps <= if_speed_mbps THEN 'rating_too_low'
        WHEN raw_in < 0 AND sys_uptime_s IS NULL THEN 'unconfirmed_restart'
        ELSE 'bad_reading'
    END AS cause
FROM (
    SELECT *, in_octets_delta::DOUBLE * 8 / nullif(elapsed_s, 0) / 1e6 AS real_mbps
    FROM corrected_pairs
) JOIN dim_interface USING (device_id, interface_id)
WHERE util_pct > 100
