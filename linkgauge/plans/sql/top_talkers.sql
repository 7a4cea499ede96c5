WITH daily AS (
    SELECT site, bucket_start::DATE AS day, device_id, interface_id,
        try_cast(coalesce(sum(in_octets_delta), 0) + coalesce(sum(out_octets_delta), 0) AS BIGINT)
            AS octets
    FROM gold_iface_interval GROUP BY ALL
)
SELECT site, day,
    (row_number() OVER (PARTITION BY site, day
        ORDER BY octets DESC, device_id NULLS LAST, interface_id NULLS LAST))::INT AS position,
    device_id, interface_id, octets,
    octets / nullif(sum(octets) OVER (PARTITION BY site, day), 0) * 100 AS share_pct
FROM daily
QUALIFY position <= 5
