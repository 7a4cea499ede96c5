SELECT date_trunc('hour', received_at) AS received_hour, count(DISTINCT source_file) AS files,
    count(*) AS rows_landed, count(DISTINCT _row_hash) AS distinct_hashes
FROM hashed_polls
GROUP BY ALL
