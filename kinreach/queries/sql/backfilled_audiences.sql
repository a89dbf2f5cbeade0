SELECT cid, log_day, agsid, p0, row_number() OVER (PARTITION BY cid, log_day ORDER BY round(p0, 9), agsid) AS place
FROM profile_scores JOIN profiled_users USING (profile) JOIN campaigns USING (cid)
WHERE kind = 'backfill' AND run_day = log_day
QUALIFY place <= audience_size
