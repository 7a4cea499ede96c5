SELECT poll_id, device_id, interface_id, bucket_start, poll_ts,
    raw_in + if(raw_in < 0, 4294967296, 0) AS in_octets_recovered,
    raw_out + if(raw_out < 0, 4294967296, 0) AS out_octets_recovered
FROM corrected_pairs
WHERE reboot_flag AND elapsed_s - up_d BETWEEN 42949672 - 60 AND 42949672 + 60
