SELECT * EXCLUDE line_no FROM stream_price_revisions
