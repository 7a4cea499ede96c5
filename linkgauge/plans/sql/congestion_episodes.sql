WITH hot AS (
    SELECT device_id, interface_id, time_bucket(INTERVAL 5 MINUTE, bucket_start) AS slot_start,
        max(util_pct) AS peak
    FROM gold_iface_interval WHERE util_pct > 80 GROUP BY ALL
), breaks AS (
    SELECT *, slot_start - INTERVAL 5 MINUTE IS DISTINCT FROM lag(slot_start) OVER (
        PARTITION BY device_id, interface_id ORDER BY slot_start) AS opens
    FROM hot
), runs AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY device_id, interface_id ORDER BY slot_start) AS run
    FROM breaks
)
SELECT device_id, interface_id, min(slot_start) AS episode_start,
    max(slot_start) + INTERVAL 5 MINUTE AS episode_end, 5 * count(*) AS minutes,
    max(peak) AS peak_util_pct
FROM runs
GROUP BY device_id, interface_id, run
