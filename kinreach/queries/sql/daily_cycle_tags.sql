SELECT cid, agsid AS uid,
       concat('{X:MO!Y:LK!Z:01!C:', cid, '!V:1!T:', strftime(max(log_day), '%y%m%d'), '2359}') AS tag,
       min(log_day) AS first_day, max(log_day) AS last_day, count(*)::INT AS runs,
       max(log_day) = any_value(latest) AS active, count(*) AS messages
FROM (
    SELECT cid, log_day, agsid, max(log_day) OVER (PARTITION BY cid) AS latest
    FROM profile_scores JOIN profiled_users USING (profile) JOIN campaigns USING (cid)
    WHERE kind = 'backfill' AND run_day = log_day
    QUALIFY row_number() OVER (PARTITION BY cid, log_day ORDER BY round(p0, 9), agsid) <= audience_size
)
WHERE agsid <> '' AND NOT contains(agsid, ',') GROUP BY cid, agsid
