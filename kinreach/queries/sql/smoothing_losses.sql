SELECT cid, smoothing, count(*) AS scored, avg(-ln(if(label = 0, p0, p1))) AS log_loss,
       row_number() OVER (PARTITION BY cid ORDER BY round(log_loss, 9), smoothing) = 1 AS best
FROM stored_rows JOIN profile_scores USING (cid, run_day, profile)
WHERE kind = 'held out' GROUP BY cid, smoothing
