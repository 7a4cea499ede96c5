WITH raw AS (
    UNPIVOT (SELECT count(COLUMNS('poll_ts|octets|speed|uptime')) FROM hashed_polls)
    ON COLUMNS(*) INTO NAME column_name VALUE present
), typed AS (
    UNPIVOT (SELECT count(COLUMNS('poll_ts|octets|speed|uptime')) FROM typed_polls)
    ON COLUMNS(*) INTO NAME column_name VALUE parsed
)
SELECT column_name, row_count, row_count - present AS missing, present - parsed AS unparseable,
    row_count - parsed AS nulls_after
FROM (SELECT *, (SELECT count(*) FROM if_polls) AS row_count FROM raw JOIN typed USING (column_name))
