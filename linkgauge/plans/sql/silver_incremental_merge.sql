WITH delivered AS (
    SELECT received_at::DATE AS batch_date, count(*) AS rows_read FROM if_polls GROUP BY ALL
), won AS (
    SELECT received_at::DATE AS batch_date, count(*) AS n FROM winning_copies GROUP BY ALL
)
SELECT batch_date, rows_read, coalesce(n, 0) AS inserted, rows_read - inserted AS ignored,
    (sum(n) OVER (ORDER BY batch_date))::BIGINT AS silver_rows
FROM delivered LEFT JOIN won USING (batch_date)
