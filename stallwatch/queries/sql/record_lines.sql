-- The records that fit their header as raw lines, numbered by file and record.
SELECT {'file_id': file_id, 'record_no': record_no} AS line_no, NULL AS received_at,
       * EXCLUDE (file_id, record_no, status, names, overlong)
FROM named_records WHERE NOT overlong
