WITH checks(check_name, actual, comparison, expected) AS (
    SELECT 'bronze_poll_rows', count(*), '=', (SELECT count(*) FROM if_polls) FROM hashed_polls
    UNION ALL
    SELECT 'bronze_master_rows', count(*), '=', (SELECT count(*) FROM if_master) FROM hashed_master
    UNION ALL
    SELECT 'silver_rows', count(*), '=', (SELECT count(DISTINCT [poll_id]) FROM typed_polls)
    FROM silver_poll
    UNION ALL
    SELECT 'dim_keys', count(*), '=', count(DISTINCT [device_id, interface_id]) FROM dim_interface
    UNION ALL
    SELECT 'negatives_explained', neg_in, '=', in_wraps + reboots FROM delta_evidence
    UNION ALL
    SELECT 'gold_rows', row_count, '=', (SELECT count(*) FROM counter_deltas) FROM gold_totals
    UNION ALL SELECT 'null_rates', null_in_mbps, '=', reboots FROM gold_totals
    UNION ALL SELECT 'max_delta', max_delta, '<=', 1500000000 FROM gold_totals
    UNION ALL SELECT 'over_100pct', over_100pct, '=', 0 FROM gold_totals
)
SELECT *, coalesce(if(comparison = '=', actual = expected, actual <= expected), false) AS ok
FROM checks
