SELECT *,
    (epoch_us(poll_ts) - epoch_us(bucket_start)) / 1e6 AS elapsed_s,
    up_d < 0 AS reboot_flag,
    raw_in < 0 AND NOT reboot_flag AS wrap_flag,
    raw_out < 0 AND NOT reboot_flag AS out_wrap_flag,
    if(reboot_flag, NULL, raw_in + if(raw_in < 0, 4294967296, 0)) AS in_octets_delta,
    if(reboot_flag, NULL, raw_out + if(raw_out < 0, 4294967296, 0)) AS out_octets_delta,
    in_octets_delta::DOUBLE * 8 / 300 / 1e6 AS in_mbps,
    out_octets_delta::DOUBLE * 8 / 300 / 1e6 AS out_mbps
FROM poll_pairs
