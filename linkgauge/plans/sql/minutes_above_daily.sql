SELECT device_id, interface_id, rated_mbps, bucket_start::DATE AS day,
    5 * count(*) FILTER (util_pct > 80) AS minutes_above_80,
    5 * count(util_pct) AS minutes_measured, max(util_pct) AS peak_util_pct
FROM gold_iface_interval
GROUP BY device_id, interface_id, rated_mbps, day
HAVING minutes_above_80 > 0
