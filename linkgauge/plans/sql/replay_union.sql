SELECT device_id, count(*) AS feed_rows,
    count(*) FILTER (poll_ts::TIME < TIME '04:10:00') AS replayed_rows,
    feed_rows + replayed_rows AS combined_rows, count(DISTINCT [poll_id]) AS distinct_polls
FROM typed_polls
GROUP BY device_id
