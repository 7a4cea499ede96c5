WITH delays AS (
    SELECT device_id, (epoch_us(received_at) - epoch_us(poll_ts)) / 1e6 AS delay_s,
        poll_ts < max(poll_ts) OVER (PARTITION BY device_id, interface_id
            ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS overtaken
    FROM winning_copies
    WHERE poll_ts IS NOT NULL
)
SELECT device_id, count(*) AS polls, count(*) FILTER (overtaken) AS out_of_order,
    median(delay_s) AS median_delay_s, max(delay_s) AS max_delay_s
FROM delays
GROUP BY device_id
