WITH typed AS (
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
    FROM (SELECT *, p AS given, regexp_extract(poll_ts,
        '^[\s\v]*(\d{4}-\d\d-\d\d)[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?'
            || '(?:Z|([+-])(0\d|1[0-8]):([0-5]\d))?[\s\v]*$',
        ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']) AS t FROM if_polls p)
), marked AS (
    SELECT given, CASE
        WHEN '' IN (coalesce(poll_id, ''), coalesce(device_id, ''), coalesce(interface_id, ''))
            THEN 'missing_key'
        WHEN poll_ts IS NULL THEN 'bad_time'
        WHEN coalesce(in_octets, -1) < 0 OR coalesce(out_octets, -1) < 0 THEN 'bad_counter'
        WHEN coalesce(sys_uptime_s, -1) < 0 THEN 'bad_uptime' END AS reason
    FROM typed
)
SELECT given.*, reason FROM marked WHERE reason IS NOT NULL
