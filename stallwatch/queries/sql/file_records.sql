-- The unquoted fields of every record of every delivered file; the header is record 0.
WITH cut AS (
    SELECT file_id, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:[^"\r\n]|"[^"]*")+') AS texts
    FROM price_files
), numbered AS (
    SELECT file_id, generate_subscripts(texts, 1) - 1 AS record_no, unnest(texts) AS text FROM cut
)
SELECT file_id, record_no,
       [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || text, ',((?:"[^"]*")+|[^,]*)', 1)] AS fields
FROM numbered
