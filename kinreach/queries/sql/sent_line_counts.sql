SELECT cid, run_day, lines, coalesce(entries, 0) AS sent, lines - sent AS rejected
FROM (SELECT cid, run_day, count(*) AS lines FROM tag_lines GROUP BY ALL)
LEFT JOIN (SELECT cid, run_day, count(*) AS entries FROM tag_entries GROUP BY ALL) USING (cid, run_day)
