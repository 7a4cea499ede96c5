WITH marked AS (
    SELECT *, if(in_mbps IS NULL, NULL, place) AS known_place FROM corrected_pairs
), neighbours AS (
    SELECT *, lag(known_place IGNORE NULLS) OVER w AS x0, lag(in_mbps IGNORE NULLS) OVER w AS y0,
        lead(known_place IGNORE NULLS) OVER w AS x1, lead(in_mbps IGNORE NULLS) OVER w AS y1
    FROM marked
    WINDOW w AS (PARTITION BY device_id, interface_id ORDER BY place)
)
SELECT poll_id, device_id, interface_id, bucket_start,
    coalesce(n.in_mbps, y0 + (y1 - y0) * (place - x0) / (x1 - x0)) AS in_mbps,
    n.in_mbps IS NULL AND x0 + x1 IS NOT NULL AS estimated
FROM neighbours n
