WITH files AS (SELECT *, lag(run_day) OVER (PARTITION BY cid ORDER BY run_day) AS previous_day FROM tag_files),
present AS (SELECT cid, run_day, uid, previous_day FROM files JOIN members USING (cid, run_day)),
past AS (
    SELECT cid, files.run_day, uid, previous_day FROM files JOIN members USING (cid) WHERE members.run_day = previous_day
)
SELECT cid, run_day, uid, 'added' AS change, previous_day FROM (FROM present EXCEPT FROM past)
UNION ALL
SELECT cid, run_day, uid, 'removed', previous_day FROM (FROM past EXCEPT FROM present)
