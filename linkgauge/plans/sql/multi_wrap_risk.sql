WITH widths AS (
    SELECT device_id, interface_id,
        count(*) FILTER (in_octets >= 4294967296 OR out_octets >= 4294967296) > 0 AS wide
    FROM silver_poll GROUP BY ALL
), limits AS (
    SELECT *, 4294967296 * 8 / (rated_mbps * 1e6) AS wrap_time_s
    FROM distinct_ratings WHERE rated_mbps > 0
)
SELECT device_id, interface_id, rated_mbps, wrap_time_s, count(*) AS intervals,
    count(*) FILTER (elapsed_s >= wrap_time_s) AS risky_intervals, bool_or(wide) AS wide_counter
FROM corrected_pairs
JOIN limits USING (device_id, interface_id)
JOIN widths USING (device_id, interface_id)
GROUP BY device_id, interface_id, rated_mbps, wrap_time_s
HAVING risky_intervals > 0
