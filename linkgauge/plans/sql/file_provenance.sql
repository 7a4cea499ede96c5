WITH kept AS (SELECT source_file, count(*) AS n FROM winning_copies GROUP BY source_file)
SELECT source_file, min(received_at) AS first_received_at, count(*) AS row_count,
    count(DISTINCT _row_hash) AS distinct_rows, coalesce(max(n), 0) AS rows_kept,
    min(poll_ts) AS min_poll_ts, max(poll_ts) AS max_poll_ts
FROM typed_deliveries LEFT JOIN kept USING (source_file)
GROUP BY source_file
