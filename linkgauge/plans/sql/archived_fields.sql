-- The fields of each archived line that holds a record.
SELECT file_name, line_no, list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda x: nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')) AS f
FROM poll_lines
WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
