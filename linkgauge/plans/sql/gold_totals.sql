SELECT count(*) AS row_count,
    sum(wrap_flag::INT)::BIGINT AS wraps,
    sum(reboot_flag::INT)::BIGINT AS reboots,
    sum((in_mbps IS NULL)::INT)::BIGINT AS null_in_mbps,
    max(in_octets_delta) AS max_delta,
    sum((util_pct > 100)::INT)::BIGINT AS over_100pct,
    sum((util_pct > 80)::INT)::BIGINT AS intervals_over_80,
    5 * intervals_over_80 AS minutes_above_80
FROM gold_iface_interval
