SELECT poll_id, device_id, interface_id, poll_ts, in_total, out_total FROM accumulated_pairs
