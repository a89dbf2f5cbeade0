SELECT cid, run_day AS log_day, label,
       (row_number() OVER (PARTITION BY cid, run_day, label ORDER BY block, idx) - 1)::INT AS slot,
       feature, value, label_rows AS cases, prior, theta
FROM thetas WHERE kind = 'backfill' AND NOT dropped
