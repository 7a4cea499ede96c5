WITH daily AS (
    SELECT device_id, interface_id, bucket_start::DATE AS day, count(in_octets_delta) AS samples,
        avg(in_octets_delta) * 8 / 300 / 1e6 AS mean_in_mbps
    FROM corrected_pairs GROUP BY ALL
)
SELECT d.*, p.mean_in_mbps AS prev_mean_in_mbps,
    d.mean_in_mbps / nullif(p.mean_in_mbps, 0) AS growth_factor
FROM daily d
LEFT JOIN daily p ON p.day = d.day - 1 AND p.device_id IS NOT DISTINCT FROM d.device_id
    AND p.interface_id IS NOT DISTINCT FROM d.interface_id
