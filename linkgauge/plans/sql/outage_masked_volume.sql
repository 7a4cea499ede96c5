WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM outage_windows w
        WHERE trim(w.device_id, ' ') = p.device_id
            AND (w.interface_id IS NULL OR trim(w.interface_id, ' ') = p.interface_id)
            AND starts_at <= p.poll_ts AND (ends_at IS NULL OR p.poll_ts < ends_at)
    ) AS masked
    FROM corrected_pairs p
)
SELECT device_id, interface_id, bucket_start::DATE AS day, count(*) AS intervals,
    count(*) FILTER (masked) AS masked_intervals,
    try_cast(coalesce(sum(in_octets_delta) FILTER (NOT masked), 0) AS BIGINT) AS in_octets,
    try_cast(coalesce(sum(out_octets_delta) FILTER (NOT masked), 0) AS BIGINT) AS out_octets
FROM marked
GROUP BY ALL
