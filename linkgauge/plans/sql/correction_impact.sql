SELECT device_id, interface_id,
    try_cast(coalesce(sum(in_octets_delta), 0) AS BIGINT) AS corrected_octets,
    try_cast(coalesce(sum(raw_in) FILTER (raw_in > 0), 0) AS BIGINT) AS positive_only_octets,
    try_cast(coalesce(sum(raw_in), 0) + 4294967296 * count(*) FILTER (raw_in < 0) AS BIGINT)
        AS always_wrap_octets
FROM corrected_pairs
GROUP BY ALL
