SELECT device_id, interface_id, site, role, rated_mbps, bucket_start, in_octets_delta,
    out_octets_delta, in_mbps, out_mbps, in_mbps / nullif(rated_mbps, 0) * 100 AS util_pct,
    wrap_flag, reboot_flag
FROM corrected_pairs LEFT JOIN dim_interface USING (device_id, interface_id)
