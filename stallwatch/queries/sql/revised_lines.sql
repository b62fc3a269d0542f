-- The raw lines after all revisions.
SELECT NULL AS received_at, * EXCLUDE revision_id FROM merge_price_revisions
