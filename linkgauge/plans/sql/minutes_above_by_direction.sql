SELECT device_id, interface_id, rated_mbps,
    5 * count(*) FILTER (util_pct > 80) AS inbound_minutes,
    5 * count(*) FILTER (out_pct > 80) AS outbound_minutes,
    5 * count(*) AS either_minutes
FROM (SELECT *, out_mbps / nullif(rated_mbps, 0) * 100 AS out_pct FROM gold_iface_interval)
WHERE greatest(util_pct, out_pct) > 80
GROUP BY ALL
