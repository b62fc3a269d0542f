-- The standardised column names of every delivered file, and the required ones that it lacks.
WITH named AS (
    SELECT files.file_id,
           coalesce([replace(lower(regexp_replace(name, '^[\pZ\s]+|[\pZ\s]+$', '', 'g')), ' ', '_') FOR name IN fields],
               [])
               AS names
    FROM price_files files LEFT JOIN file_records header ON header.file_id = files.file_id AND record_no = 0
)
SELECT *,
       [name FOR name IN ['date', 'admin1', 'admin2', 'market', 'market_id', 'latitude', 'longitude', 'category',
                          'commodity', 'commodity_id', 'unit', 'pricetype', 'price']
        IF NOT list_contains(names, name)] AS missing,
       CASE WHEN names = [] THEN 'empty'
            WHEN list_unique(names) < len(names) THEN 'repeated_column'
            WHEN missing <> [] THEN 'missing_columns'
            ELSE 'accepted' END AS status
FROM named
