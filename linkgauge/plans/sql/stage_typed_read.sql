WITH texts AS (
    SELECT upload_id, record_no, f[1] AS device_id, f[2] AS interface_id, f[3] AS poll_ts,
        f[4] AS in_octets, f[5] AS out_octets, f[6] AS if_speed_mbps, f[7] AS admin_status,
        f[8] AS sys_uptime_s, f[9] AS poll_id, f
    FROM uploaded_fields
    WHERE layout = 'polls'
), typed AS (
    SELECT * EXCLUDE (t) REPLACE (
        if(t.day < '0001', NULL, try_cast(concat(t.day, ' ', t.clock, t.fraction) AS TIMESTAMP))
            - to_minutes(coalesce(
                60 * try_cast(t.sign || t.hours AS INT) + try_cast(t.sign || t.minutes AS INT), 0))
            AS poll_ts,
        try_cast(regexp_extract(in_octets, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT)
            AS in_octets,
        try_cast(regexp_extract(out_octets, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT)
            AS out_octets,
        try_cast(regexp_extract(if_speed_mbps, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
            AS if_speed_mbps,
        try_cast(regexp_extract(sys_uptime_s, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT)
            AS sys_uptime_s
    )
    FROM (SELECT *, regexp_extract(poll_ts,
        '^[\s\v]*(\d{4}-\d\d-\d\d)[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?'
            || '(?:Z|([+-])(0\d|1[0-8]):([0-5]\d))?[\s\v]*$',
        ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']) AS t FROM texts)
)
SELECT * EXCLUDE (f),
    len(f) = 9
        AND (f[3] IS NULL OR poll_ts IS NOT NULL)
        AND (f[4] IS NULL OR in_octets IS NOT NULL)
        AND (f[5] IS NULL OR out_octets IS NOT NULL)
        AND (f[6] IS NULL OR if_speed_mbps IS NOT NULL)
        AND (f[8] IS NULL OR sys_uptime_s IS NOT NULL) AS is_valid
FROM typed
