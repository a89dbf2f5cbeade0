SELECT cid, uid, first(tag ORDER BY run_day DESC, tag DESC) AS tag, min(run_day) AS first_day, max(run_day) AS last_day,
       count(DISTINCT run_day)::INT AS runs, max(run_day) = any_value(latest) AS active
FROM tag_entries JOIN (SELECT cid, max(run_day) AS latest FROM tag_files GROUP BY cid) USING (cid)
WHERE uid <> '' GROUP BY cid, uid
