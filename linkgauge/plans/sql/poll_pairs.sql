-- Each timed poll that has a predecessor, with its place in the series and the raw differences.
SELECT *, row_number() OVER w AS place, lag(poll_ts) OVER w AS bucket_start,
    lag(admin_status) OVER w AS status_before,
    try_cast(in_octets::HUGEINT - lag(in_octets) OVER w AS BIGINT) AS raw_in,
    try_cast(out_octets::HUGEINT - lag(out_octets) OVER w AS BIGINT) AS raw_out,
    try_cast(sys_uptime_s::HUGEINT - lag(sys_uptime_s) OVER w AS BIGINT) AS up_d
FROM silver_poll
WHERE poll_ts IS NOT NULL
WINDOW w AS (PARTITION BY device_id, interface_id ORDER BY poll_ts, poll_id NULLS FIRST)
QUALIFY place > 1
