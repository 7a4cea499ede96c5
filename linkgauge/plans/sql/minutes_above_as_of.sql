WITH edited AS (
    SELECT p.device_id, p.interface_id, in_mbps, change_type, rated_mbps
    FROM corrected_pairs p
    LEFT JOIN valid_edits e ON p.device_id = e.device_id AND p.interface_id = e.interface_id
        AND changed_at <= bucket_start
    QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY changed_at DESC, change_id DESC) = 1
), rated AS (
    SELECT device_id, interface_id, rated_mbps, in_mbps FROM edited WHERE change_type = 'upsert'
    UNION ALL
    SELECT device_id, interface_id, r.rated_mbps, in_mbps
    FROM edited JOIN distinct_ratings r USING (device_id, interface_id)
    WHERE change_type IS NULL
)
SELECT device_id, interface_id, rated_mbps, 5 * count(*) AS minutes_measured,
    5 * count(*) FILTER (in_mbps / rated_mbps * 100 > 80) AS minutes_above_80
FROM rated
WHERE in_mbps IS NOT NULL AND rated_mbps <> 0
GROUP BY ALL
