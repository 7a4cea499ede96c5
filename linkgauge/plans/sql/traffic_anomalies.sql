WITH centred AS (
    SELECT *, median(in_octets_delta) OVER (
        PARTITION BY device_id, interface_id, hour(bucket_start)) AS usual
    FROM corrected_pairs
    WHERE in_octets_delta IS NOT NULL
), spread AS (
    SELECT *, median(abs(in_octets_delta - usual)) OVER (
        PARTITION BY device_id, interface_id, hour(bucket_start)) AS spread
    FROM centred
)
SELECT poll_id, device_id, interface_id, bucket_start, in_mbps,
    usual * 8 / 300 / 1e6 AS usual_mbps, (in_octets_delta - usual) / spread AS score
FROM spread
WHERE spread > 0 AND abs(in_octets_delta - usual) > 5 * spread
