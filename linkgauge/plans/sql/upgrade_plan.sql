WITH months AS (
    SELECT device_id, interface_id, date_trunc('month', bucket_start)::DATE AS month,
        least(count(in_mbps), count(out_mbps)) AS samples,
        greatest(
            list(in_mbps ORDER BY in_mbps NULLS LAST)[(95 * count(in_mbps) + 99) // 100],
            list(out_mbps ORDER BY out_mbps NULLS LAST)[(95 * count(out_mbps) + 99) // 100]
        ) AS p95_mbps
    FROM corrected_pairs WHERE year(bucket_start) >= 2000 GROUP BY ALL HAVING samples >= 20
)
SELECT device_id, interface_id, rated_mbps, month, samples, p95_mbps,
    p95_mbps / rated_mbps * 100 AS p95_util_pct, (
        SELECT min(speed)
        FROM unnest([10, 20, 50, 100, 200, 500, 1000, 2500, 10000, 25000, 100000, 400000]) s(speed)
        WHERE p95_mbps / speed * 100 <= 80
    ) AS needed_mbps
FROM months JOIN distinct_ratings USING (device_id, interface_id)
WHERE rated_mbps > 0 AND p95_mbps / rated_mbps * 100 > 80
