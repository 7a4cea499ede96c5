SELECT poll_id, device_id, interface_id, bucket_start, poll_ts, in_octets_delta, out_octets_delta,
    reboot_flag, wrap_flag, out_wrap_flag
FROM corrected_pairs
