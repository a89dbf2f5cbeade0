SELECT cid, run_day, left_out, positives + negatives AS scored, auc, log_loss FROM next_run_quality
