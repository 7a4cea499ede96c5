SELECT file_name, count(*) AS line_count,
    bool_or(line_no = 1 AND line_text = 'device_id,interface_id,poll_ts,in_octets,out_octets,'
        || 'if_speed_mbps,admin_status,sys_uptime_s,poll_id') AS header_ok,
    count(*) FILTER (line_no <> 1 AND f IS NULL) AS blank_lines,
    count(f) AS records,
    count(*) FILTER (len(f) < 9) AS short_records,
    count(*) FILTER (len(f) > 9) AS long_records
FROM poll_lines LEFT JOIN archived_fields USING (file_name, line_no)
GROUP BY file_name
