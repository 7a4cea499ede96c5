WITH marked AS (
    SELECT *, if(admin_status = 'down', 0, in_octets_delta) AS octets,
        if(hour(poll_ts) * 12 + minute(poll_ts) // 5 BETWEEN 121 AND 216, 'busy', 'quiet') AS period
    FROM corrected_pairs
)
SELECT device_id, interface_id, period, count(*) AS intervals,
    count(*) FILTER (admin_status = 'down') AS down_intervals,
    try_cast(sum(octets) AS BIGINT) AS in_octets, avg(octets) * 8 / 300 / 1e6 AS mean_in_mbps
FROM marked
GROUP BY ALL
