WITH tiered AS (
    SELECT *, row_number() OVER () AS own_row, CASE
        WHEN bucket_start >= '2026-04-01' THEN 'interval'
        WHEN bucket_start >= '2026-03-31' THEN 'hour'
        ELSE 'day'
    END AS tier
    FROM gold_iface_interval
)
SELECT tier, device_id, interface_id, site, role, rated_mbps,
    if(tier = 'interval', bucket_start, date_trunc(tier, bucket_start)) AS period_start,
    count(*) AS intervals, count(in_octets_delta) AS samples,
    try_cast(sum(in_octets_delta) AS BIGINT) AS in_octets,
    try_cast(sum(out_octets_delta) AS BIGINT) AS out_octets,
    max(util_pct) AS peak_util_pct,
    count(*) FILTER (wrap_flag) AS wraps, count(*) FILTER (reboot_flag) AS reboots,
    5 * count(*) FILTER (util_pct > 80) AS minutes_above_80
FROM tiered
GROUP BY tier, device_id, interface_id, site, role, rated_mbps, period_start,
    if(tier = 'interval', own_row, 0)
