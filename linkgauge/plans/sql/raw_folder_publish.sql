SELECT 'if_polls' AS folder, count(*) AS rows_given, count(*) AS rows_read_back,
    count(*) FILTER (regexp_matches(device_id, '^ | $') OR regexp_matches(interface_id, '^ | $'))
        AS padded_rows
FROM if_polls
UNION ALL
SELECT 'if_master', count(*), count(*),
    count(*) FILTER (regexp_matches(device_id, '^ | $') OR regexp_matches(interface_id, '^ | $'))
FROM if_master
