WITH classified AS (
    SELECT 'adjacency_lines' AS input_name, raw_line,
           CASE WHEN trim(split_part(raw_line, chr(9), 1), ' ') = '' THEN 'no_user'
                WHEN replace(split_part(raw_line, chr(9), 2), ',', '') = '' THEN 'no_friends'
                WHEN len(string_split(raw_line, chr(9))) > 2 THEN 'extra_fields' END AS flaw
    FROM adjacency_lines
    UNION ALL
    SELECT 'review_lines', raw_line,
           CASE WHEN len(fields) < 4 THEN 'too_few_fields'
                WHEN stars IS NULL THEN 'bad_stars'
                WHEN len(fields) > 4 THEN 'extra_fields' END
    FROM review_fields
    UNION ALL
    SELECT 'business_lines', raw_line,
           CASE WHEN len(string_split(raw_line, '::')) < 3 THEN 'too_few_fields'
                WHEN len(string_split(raw_line, '::')) > 3 THEN 'extra_fields' END
    FROM business_lines
)
SELECT input_name, if(trim(raw_line, ' ') = '', 'blank', coalesce(flaw, 'ok')) AS verdict,
       count(*) AS line_count, count(DISTINCT raw_line) AS distinct_lines
FROM classified GROUP BY ALL
