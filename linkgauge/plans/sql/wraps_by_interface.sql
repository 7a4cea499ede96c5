SELECT device_id, interface_id, rated_mbps,
    if(count(wrap_flag) = 0, NULL, count(*) FILTER (wrap_flag)) AS wraps
FROM gold_iface_interval
GROUP BY ALL
ORDER BY wraps DESC NULLS LAST
