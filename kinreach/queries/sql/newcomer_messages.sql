SELECT cid, run_day, 'topic_tagdata' AS topic, arg_max(message, tag) AS value
FROM tag_entries entry
JOIN (SELECT *, lag(run_day) OVER (PARTITION BY cid ORDER BY run_day) AS previous_day FROM tag_files) USING (cid, run_day)
WHERE uid <> '' AND NOT EXISTS (FROM members m WHERE m.cid = entry.cid AND m.run_day = previous_day AND m.uid = entry.uid)
GROUP BY cid, run_day, uid
