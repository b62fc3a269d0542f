-- Every field trimmed, with missing markers as null.
WITH trimmed AS (
    SELECT line_no,
           regexp_replace(COLUMNS(* EXCLUDE (line_no, received_at)),
                          '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g')
    FROM raw_prices
)
SELECT line_no,
       CASE WHEN COLUMNS(* EXCLUDE line_no) NOT IN (
                '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
                'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
            THEN COLUMNS(* EXCLUDE line_no) END
FROM trimmed
