SELECT cid, run_day, agsid, label, coalesce([(profile[slot[1]] = slot[2])::DOUBLE FOR slot IN slots], []) AS features
FROM stored_rows LEFT JOIN (
    SELECT cid, run_day, list([block, value] ORDER BY block, idx) AS slots
    FROM encoders WHERE kind = 'stored' AND NOT dropped GROUP BY cid, run_day
) USING (cid, run_day)
