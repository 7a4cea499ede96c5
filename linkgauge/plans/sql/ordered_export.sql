SELECT row_number() OVER (ORDER BY
    device_id NULLS LAST, interface_id NULLS LAST, poll_ts NULLS LAST, poll_id NULLS LAST
) AS record_no, *
FROM silver_poll
