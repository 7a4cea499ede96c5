WITH accepted AS (
    SELECT * FROM typed_deliveries
    WHERE poll_ts IS NOT NULL
    QUALIFY coalesce(poll_ts > max(poll_ts) OVER (
        PARTITION BY device_id, interface_id ORDER BY received_at, poll_ts, _row_hash
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), steps AS (
    SELECT device_id, interface_id, lag(poll_ts) OVER w AS bucket_start, poll_ts,
        try_cast(in_octets::HUGEINT - lag(in_octets) OVER w AS BIGINT) AS raw_in,
        try_cast(out_octets::HUGEINT - lag(out_octets) OVER w AS BIGINT) AS raw_out,
        try_cast(sys_uptime_s::HUGEINT - lag(sys_uptime_s) OVER w AS BIGINT) < 0 AS rebooted
    FROM accepted
    WINDOW w AS (PARTITION BY device_id, interface_id ORDER BY poll_ts)
)
SELECT device_id, interface_id, bucket_start, poll_ts,
    if(rebooted, NULL, raw_in + if(raw_in < 0, 4294967296, 0)) AS in_octets_delta,
    if(rebooted, NULL, raw_out + if(raw_out < 0, 4294967296, 0)) AS out_octets_delta,
    in_octets_delta::DOUBLE * 8 / 300 / 1e6 AS in_mbps,
    out_octets_delta::DOUBLE * 8 / 300 / 1e6 AS out_mbps,
    raw_in < 0 AND NOT rebooted AS wrap_flag, rebooted AS reboot_flag
FROM steps
WHERE bucket_start IS NOT NULL
