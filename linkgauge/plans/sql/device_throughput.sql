WITH ports AS (
    SELECT device_id, interface_id, time_bucket(INTERVAL 5 MINUTE, bucket_start) AS slot_start,
        sum(in_octets_delta) AS received, sum(out_octets_delta) AS sent
    FROM corrected_pairs
    WHERE device_id IS NOT NULL AND interface_id IS NOT NULL
    GROUP BY ALL
)
SELECT device_id, slot_start, count(*) AS interfaces,
    sum(received)::DOUBLE * 8 / 300 / 1e6 AS in_mbps, sum(sent)::DOUBLE * 8 / 300 / 1e6 AS out_mbps,
    first(interface_id ORDER BY received DESC, interface_id) FILTER (received IS NOT NULL)
        AS busiest_interface_id
FROM ports
GROUP BY ALL
