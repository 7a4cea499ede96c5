SELECT 'polls_only' AS side, device_id, interface_id, count(*) AS row_count
FROM silver_poll ANTI JOIN dim_interface USING (device_id, interface_id)
GROUP BY device_id, interface_id
UNION ALL
SELECT 'master_only', device_id, interface_id, count(*)
FROM dim_interface ANTI JOIN silver_poll USING (device_id, interface_id)
GROUP BY device_id, interface_id
