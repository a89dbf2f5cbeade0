SELECT cid, run_day, label, (row_number() OVER (PARTITION BY cid, run_day, label ORDER BY block, idx) - 1)::INT AS slot,
       feature, value, prior, theta
FROM thetas WHERE kind = 'stored' AND NOT dropped
