WITH sides AS (
    SELECT device_id, interface_id, rated_mbps, count(*) FILTER (wrap_flag) AS gold_wraps,
        count(*) FILTER (reboot_flag) AS gold_reboots
    FROM gold_iface_interval GROUP BY ALL
    UNION ALL BY NAME
    SELECT device_id, interface_id, rated_mbps, wraps AS silver_wraps, reboots AS silver_reboots
    FROM interface_peak
), paired AS (
    SELECT device_id, interface_id, rated_mbps, max(gold_wraps) AS gold_wraps,
        max(gold_reboots) AS gold_reboots, max(silver_wraps) AS silver_wraps,
        max(silver_reboots) AS silver_reboots
    FROM sides GROUP BY ALL
)
SELECT *, CASE
    WHEN gold_wraps IS NULL THEN 'silver_only'
    WHEN silver_wraps IS NULL THEN 'gold_only'
    WHEN (gold_wraps, gold_reboots) = (silver_wraps, silver_reboots) THEN 'equal'
    ELSE 'differs' END AS status
FROM paired
