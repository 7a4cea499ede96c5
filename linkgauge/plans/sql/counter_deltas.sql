SELECT poll_id, device_id, interface_id, bucket_start AS prev_ts, poll_ts, raw_in, raw_out, up_d
FROM poll_pairs
