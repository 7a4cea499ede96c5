WITH points AS (
    SELECT *, (epoch_us(bucket_start) - max(epoch_us(bucket_start)) OVER (
        PARTITION BY device_id, interface_id, rated_mbps)) / 86400e6 AS days
    FROM gold_iface_interval
    WHERE util_pct IS NOT NULL
), lines AS (
    SELECT device_id, interface_id, rated_mbps, count(*) AS samples,
        regr_slope(util_pct, days) AS slope, regr_intercept(util_pct, days) AS last_value
    FROM points
    GROUP BY device_id, interface_id, rated_mbps
    HAVING count(DISTINCT bucket_start) > 1
)
SELECT * EXCLUDE (slope, last_value),
    if(abs(slope) < 1e-9, 0, slope) AS slope_pct_per_day,
    if(abs(last_value) < 1e-9, 0, last_value) AS fitted_pct,
    CASE WHEN fitted_pct >= 80 THEN 0
        WHEN slope_pct_per_day > 0 THEN (80 - fitted_pct) / slope_pct_per_day END AS days_to_80
FROM lines
