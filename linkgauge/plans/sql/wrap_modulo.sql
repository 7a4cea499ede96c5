SELECT poll_id, device_id, interface_id, poll_ts,
    in_total & 4294967295 AS in_counter, in_total >> 32 AS in_wraps,
    out_total & 4294967295 AS out_counter, out_total >> 32 AS out_wraps
FROM running_total
