WITH cells(table_name, column_name, raw_value) AS (
    SELECT 'if_master', 'device_id', device_id FROM if_master
    UNION ALL SELECT 'if_master', 'interface_id', interface_id FROM if_master
    UNION ALL SELECT 'if_polls', 'device_id', device_id FROM if_polls
    UNION ALL SELECT 'if_polls', 'interface_id', interface_id FROM if_polls
)
SELECT table_name, column_name, raw_value, length(raw_value)::INT AS raw_length,
    length(trim(raw_value, ' '))::INT AS trimmed_length, count(*) AS row_count
FROM cells
WHERE raw_value LIKE ' %' OR raw_value LIKE '% '
GROUP BY ALL
