SELECT cid, log_day, agsid, p0, row_number() OVER (PARTITION BY cid, log_day ORDER BY rounded, agsid) AS place
FROM scores JOIN campaigns USING (cid)
WHERE first_day IS NULL OR first_day > log_day
QUALIFY place <= audience_size
