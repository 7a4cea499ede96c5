WITH keys(table_name, n) AS (
    SELECT unnest(['dim_interface', 'silver_poll', 'gold_iface_interval']), NULL
    UNION ALL SELECT 'dim_interface', count(*) FROM dim_interface GROUP BY device_id, interface_id
    UNION ALL
    SELECT 'silver_poll', count(*) FROM silver_poll GROUP BY device_id, interface_id, poll_ts
    UNION ALL
    SELECT 'gold_iface_interval', count(*) FROM gold_iface_interval
    GROUP BY device_id, interface_id, bucket_start
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_keys,
    count(*) FILTER (n > 1) AS repeated_keys, row_count = distinct_keys AS is_unique
FROM keys
GROUP BY table_name
