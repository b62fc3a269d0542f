SELECT * EXCLUDE (status, names, overlong) FROM named_records WHERE status = 'accepted' AND NOT overlong
