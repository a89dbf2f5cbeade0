SELECT cid, run_day, feature, value, row_count, idx, dropped FROM encoders WHERE kind = 'stored'
