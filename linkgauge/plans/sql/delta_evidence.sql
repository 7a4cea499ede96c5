WITH falls AS (
    SELECT try_cast(in_octets::HUGEINT - lag(in_octets) OVER w AS BIGINT) < 0 AS in_fell,
        try_cast(out_octets::HUGEINT - lag(out_octets) OVER w AS BIGINT) < 0 AS out_fell,
        try_cast(sys_uptime_s::HUGEINT - lag(sys_uptime_s) OVER w AS BIGINT) < 0 AS rebooted
    FROM silver_poll
    WINDOW w AS (PARTITION BY device_id, interface_id ORDER BY poll_ts NULLS FIRST, poll_id NULLS FIRST)
)
SELECT sum(in_fell::INT)::BIGINT AS neg_in,
    sum((in_fell AND NOT rebooted)::INT)::BIGINT AS in_wraps,
    sum((out_fell AND NOT rebooted)::INT)::BIGINT AS out_wraps,
    sum(rebooted::INT)::BIGINT AS reboots
FROM falls
