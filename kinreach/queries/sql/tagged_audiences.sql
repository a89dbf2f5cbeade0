SELECT cid, log_day, agsid, p0, agsid || ',{X:MO!Y:LK!Z:01!C:' || cid || '!V:1!T:2403020630}' AS line
FROM scores JOIN campaigns USING (cid)
QUALIFY row_number() OVER (PARTITION BY cid, log_day ORDER BY rounded, agsid) <= audience_size
