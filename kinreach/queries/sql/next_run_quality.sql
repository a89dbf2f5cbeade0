SELECT * EXCLUDE (left_out) FROM next_run_quality WHERE left_out = 'none'
