-- The fields of each record of each upload, with the null tokens read.
WITH bodies AS (
    SELECT upload_id, layout,
        list_filter(regexp_split_to_array(body, '\r?\n')[2:], lambda x: x <> '') AS lines
    FROM stage_files
), records AS (
    SELECT upload_id, layout, generate_subscripts(lines, 1) AS record_no, unnest(lines) AS line
    FROM bodies
), split AS (
    SELECT upload_id, layout, record_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda x: nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM records
)
SELECT * REPLACE (list_transform(f, lambda x: nullif(x, 'NULL')) AS f) FROM split
