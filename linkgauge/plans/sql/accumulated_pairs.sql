SELECT *,
    try_cast(sum(coalesce(in_octets_delta, 0)) OVER w AS BIGINT) AS in_total,
    try_cast(sum(coalesce(out_octets_delta, 0)) OVER w AS BIGINT) AS out_total,
    count(*) FILTER (reboot_flag) OVER w AS reboots_so_far
FROM corrected_pairs
WINDOW w AS (PARTITION BY device_id, interface_id ORDER BY place)
