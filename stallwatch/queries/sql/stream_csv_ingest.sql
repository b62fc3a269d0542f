WITH counted AS (
    SELECT file_id, count(*) FILTER (NOT overlong) AS fitting, count(*) FILTER (overlong) AS too_long
    FROM named_records WHERE status = 'accepted' GROUP BY file_id
), usable AS (
    SELECT line_no.file_id AS file_id, count(*) AS usable
    FROM parse_raw_prices(accepted_lines)
    WHERE date IS NOT NULL AND price > 0 AND lower(pricetype) = 'retail' AND lower(category) IS DISTINCT FROM 'non-food'
    GROUP BY 1
)
SELECT file_id, status, coalesce(fitting, 0) AS loaded_records, coalesce(too_long, 0) AS overlong_records,
       coalesce(usable.usable, 0) AS usable_records
FROM file_headers LEFT JOIN counted USING (file_id) LEFT JOIN usable USING (file_id)
