SELECT role, count(*) AS interfaces, sum(n)::BIGINT AS wraps, min(n) AS min_wraps,
    max(n) AS max_wraps
FROM (
    SELECT role, device_id, interface_id, count(*) FILTER (wrap_flag) AS n
    FROM gold_iface_interval GROUP BY ALL
)
GROUP BY role
