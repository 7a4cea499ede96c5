SELECT ['role', 'site', 'network'][1 + grouping(site) + grouping(role)] AS level, day, site, role,
    count(DISTINCT [device_id, interface_id]) AS interfaces,
    try_cast(sum(in_octets_delta) AS BIGINT) AS in_octets,
    try_cast(sum(out_octets_delta) AS BIGINT) AS out_octets,
    max(util_pct) AS peak_util_pct, 5 * count(*) FILTER (util_pct > 80) AS minutes_above_80
FROM (SELECT *, bucket_start::DATE AS day FROM gold_iface_interval)
GROUP BY day, ROLLUP (site, role)
