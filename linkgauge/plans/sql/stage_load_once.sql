WITH verdicts AS (
    SELECT upload_id, count(*) AS records, bool_and(is_valid) AS sound
    FROM (
        SELECT upload_id, is_valid FROM stage_typed_read
        UNION ALL SELECT upload_id, is_valid FROM stage_master_conform
    )
    GROUP BY upload_id
), turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY layout, file_name, body ORDER BY uploaded_at, upload_id) AS turn
    FROM stage_files
)
SELECT upload_id, file_name, layout,
    CASE WHEN layout NOT IN ('polls', 'master') OR NOT sound THEN 'rejected'
        WHEN turn > 1 THEN 'skipped' ELSE 'loaded' END AS status,
    if(status = 'loaded', coalesce(records, 0), 0) AS rows_loaded
FROM turns LEFT JOIN verdicts USING (upload_id)
