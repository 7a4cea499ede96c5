WITH slots AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 5 MINUTE, bucket_start), poll_ts, INTERVAL 5 MINUTE))
        AS slot_start
    FROM corrected_pairs
    WHERE in_octets_delta IS NOT NULL AND elapsed_s > 0 AND elapsed_s <= 3600
), shares AS (
    SELECT *, (epoch_us(least(poll_ts, slot_start + INTERVAL 5 MINUTE))
        - epoch_us(greatest(bucket_start, slot_start))) / 1e6 AS overlap_s
    FROM slots
)
SELECT device_id, interface_id, slot_start, sum(overlap_s) AS covered_s,
    sum(in_octets_delta * overlap_s / elapsed_s) AS in_octets,
    sum(in_octets_delta * overlap_s / elapsed_s) * 8 / covered_s / 1e6 AS in_mbps
FROM shares
GROUP BY device_id, interface_id, slot_start
