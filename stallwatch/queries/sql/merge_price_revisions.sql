WITH winners AS (
    SELECT * FROM price_revisions
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT line_no, revision_id, * EXCLUDE (line_no, revision_id, revised_at, withdrawn)
FROM winners WHERE withdrawn IS NOT TRUE
UNION ALL
SELECT line_no, NULL, * EXCLUDE (line_no, received_at)
FROM raw_prices WHERE line_no NOT IN (SELECT line_no FROM winners)
