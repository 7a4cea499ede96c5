WITH hours AS (
    SELECT device_id, interface_id, bucket_start::DATE AS day, bucket_start AS hour_start,
        count(in_octets_delta) OVER w AS samples,
        try_cast(coalesce(sum(in_octets_delta) OVER w, 0) AS BIGINT) AS in_octets
    FROM corrected_pairs
    WINDOW w AS (PARTITION BY device_id, interface_id ORDER BY epoch_us(bucket_start)
        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING)
)
SELECT *, in_octets::DOUBLE * 8 / 3600 / 1e6 AS in_mbps
FROM hours
QUALIFY row_number() OVER (
    PARTITION BY device_id, interface_id, day ORDER BY in_octets DESC, hour_start) = 1
