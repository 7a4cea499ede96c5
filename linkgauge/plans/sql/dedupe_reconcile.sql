WITH counts AS (
    SELECT count(*) AS rows_in, count(DISTINCT [poll_id]) AS rows_out,
        count(DISTINCT [device_id, interface_id, poll_ts, in_octets, out_octets, if_speed_mbps,
            admin_status, sys_uptime_s, poll_id]) AS versions
    FROM hashed_polls
)
SELECT rows_in, rows_in - rows_out AS duplicates, rows_in - versions AS exact_copies,
    versions - rows_out AS differing_copies, rows_out
FROM counts
