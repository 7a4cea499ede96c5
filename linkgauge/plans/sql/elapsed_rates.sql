SELECT poll_id, device_id, interface_id, bucket_start, elapsed_s,
    in_octets_delta::DOUBLE * 8 / nullif(elapsed_s, 0) / 1e6 AS in_mbps,
    out_octets_delta::DOUBLE * 8 / nullif(elapsed_s, 0) / 1e6 AS out_mbps,
    c.in_mbps AS nominal_in_mbps
FROM corrected_pairs c
