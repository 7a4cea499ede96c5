WITH months AS (
    SELECT device_id, interface_id, date_trunc('month', bucket_start)::DATE AS month,
        count(in_mbps) AS in_samples, count(out_mbps) AS out_samples,
        list(in_mbps ORDER BY in_mbps NULLS LAST) AS ins,
        list(out_mbps ORDER BY out_mbps NULLS LAST) AS outs
    FROM corrected_pairs GROUP BY ALL
)
SELECT * EXCLUDE (ins, outs), ins[(95 * in_samples + 99) // 100] AS in_p95_mbps,
    outs[(95 * out_samples + 99) // 100] AS out_p95_mbps,
    greatest(in_p95_mbps, out_p95_mbps) AS p95_mbps
FROM months
